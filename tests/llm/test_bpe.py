"""Byte-pair encoding against the tokenizers library, text by text."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import bpe


def check(encoded, texts):
    reference = Tokenizer.from_file(bpe.default_tokenizer())
    rows = encoded.collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("block_bytes", [30, 16_000_000])
def test_odd_texts(docs_of, block_bytes):
    texts = {1: None, 2: "", 3: " \n ", 4: "Hello WORLD's 12 <|endoftext|> x́ é<|startoftext|>b", 5: "aaaa aaaaa a" * 50,
             6: "a b\x1cc 　 中文 ΑΣ İx ½²", 7: "!!!!!! don't'll --__--", 8: "x" * 5000, None: "\U0001f600 no id"}
    docs = docs_of(list(texts.items())).selectExpr("*", "1 as ids", "2 as decoded")
    check(bpe.encode(docs, block_bytes=block_bytes), texts)
    assert bpe.encode(docs.limit(0)).count() == 0
    assert bpe.encode(docs.union(docs)).count() == 2 * len(texts)


def test_whole_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    check(bpe.encode(docs), dict(docs.select("doc_id", "text").collect()))
