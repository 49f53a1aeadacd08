"""Token alignment against whole-text encoding and a plain walk over the bytes."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm import alignment
from strata.llm.jobs import aligned_tokens
from strata.llm.packing import byte_alphabet
from strata_test_helpers import rows


@pytest.fixture(scope="module")
def encode():
    """Ids and byte ends of a whole text's tokens in each tokenizer, or None."""
    folder, byte = os.environ["TOKENIZER_DIR"], byte_alphabet()
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def tokens(text):
        if not text:
            return None
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        raw_a = [bytes(byte[c] for c in first.id_to_token(i)) for i in a]
        raw_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                 for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if b"".join(raw_a) != (" " + text).encode() or b"".join(raw_b) != (" " + text).encode():
            return None
        ends = lambda raw: [sum(map(len, raw[:i + 1])) for i in range(len(raw))] if len(raw) < 2000 else running(raw)
        return list(zip(a, ends(raw_a))), list(zip(b, ends(raw_b)))

    def running(raw):
        out, at = [], 0
        for r in raw:
            at += len(r)
            out.append(at)
        return out
    return tokens


def plain_alignment(texts, encode):
    """One tuple a text, as the operator returns them without the id."""
    groups_of = []
    for text in texts:
        found, groups = encode(text), []
        if found:
            a, b = found
            cuts = sorted({e for _, e in a} & {e for _, e in b})
            i = j = 0
            for cut in cuts:
                group = ([], [])
                while i < len(a) and a[i][1] <= cut:
                    group[0].append(a[i][0])
                    i += 1
                while j < len(b) and b[j][1] <= cut:
                    group[1].append(b[j][0])
                    j += 1
                groups.append(group)
        groups_of.append(groups)
    links_of = [Counter((a, b) for x, y in groups for a in x for b in y) for groups in groups_of]
    held, best = Counter(), defaultdict(int)
    for links in links_of:
        held.update(set(links))
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    return [(sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), sum(links.values()),
             ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups),
             sum(n for (a, b), n in links.items() if held[a, b] == best[a]),
             sum(n * held[pair] for pair, n in links.items())) for groups, links in zip(groups_of, links_of)]


def odd_texts():
    """Made up: control strings, characters split over several tokens, white space of all kinds."""
    rng = random.Random(5)
    alphabet = ["a", "the", " ", "  ", "\n", "\t", " ", "　", "é", "é", "\U0001f600", "\U00010348", "▁", "'s", "'", "12",
                "<s>", "</s>", "<|endoftext|>", "<0x0A>", "中文", ".", ",", "\x00", "\x1c", "ﬁ", " ", "\r\n"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 25))) for _ in range(1500)]
    return texts + [None, "", " ", "  x", "x ", "x \n", "\n x", "plain words here", "plain words here", "\U0001f600" * 3000,
                    "ab" * 40000, "".join(rng.choices("abcdefghijé中", k=30000)), "word " * 30000]


def test_odd_texts(docs_of, encode):
    texts = odd_texts()
    found = alignment.align(docs_of(list(enumerate(texts))).selectExpr("*", "1 as block", "2 as pairs"), block_bytes=20_000)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == dict(enumerate(plain_alignment(texts, encode)))
    assert alignment.align(docs_of([])).count() == 0
    assert rows(alignment.align(docs_of([(1, None), (None, "")]))) == Counter((i, 0, 0, 0, 0, "", 0, 0) for i in (1, None))


def test_table(spark, sf_dir, encode):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = Counter()
    for (doc_id, _), (n_a, n_b, n_groups, n_links, groups, n_best, total) in zip(docs, plain_alignment([t for _, t in docs], encode)):
        sha = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        expected[doc_id, n_a, n_b, n_groups, n_links, n_best, total, sha] += 1
    assert rows(aligned_tokens(spark, sf_dir)) == expected
