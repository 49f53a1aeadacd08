"""The corpus pipeline's stages on a few made-up documents, odd ones among them, and its run over an empty table."""

import random

import corpus_pipeline

rng = random.Random(8)
WORDS = ["".join(rng.choices("abcdefghijklmno", k=rng.randint(3, 8))) for _ in range(3000)]


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


def stage(name, spark, docs):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, None)


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_stages(spark, docs_of):
    own = {i: prose(120) for i in range(1, 9)}
    passage, lines = prose(60), "\n".join(prose(9) for _ in range(4))
    rows = [*own.items(), (10, None), (11, ""), (12, "12 -- 34"), (13, "❤️"),
            (20, own[1].replace(" ", "  ", 3)), (21, own[2] + " more"),                       # near copies
            (30, prose(50) + "\n" + lines), (31, prose(50) + "\n" + lines),                    # repeated lines
            (40, f"{prose(70)} {passage} {prose(70)}"), (41, f"{prose(70)} {passage} {prose(70)}")]  # a repeated passage
    docs = docs_of(rows, lang="en").selectExpr("doc_id", "text", "if(doc_id = 5, null, lang) as lang", "source", "n_chars", "1 as id", "2 as part")

    kept = stage("language", spark, docs)
    assert kept.columns == docs.columns and texts_of(kept) == {i: t for i, t in rows if i not in (10, 11, 12, 13)}
    assert {r.lang for r in kept.collect()} == {"en"}

    cut = stage("repeated lines", spark, kept)
    found = texts_of(cut)
    assert cut.columns == docs.columns and lines in found[30] and lines.split("\n")[1] not in found[31]
    assert found == texts_of(kept) | {31: found[31]} and all(r.n_chars == len(r.text) for r in cut.where("doc_id = 31").collect())

    single = stage("near-duplicates", spark, cut)
    assert single.columns == docs.columns and found.keys() - texts_of(single).keys() == {20, 21}

    left = stage("repeated passages", spark, single)
    found = texts_of(left)
    assert left.columns == docs.columns and passage in found[40] and passage.split()[30] not in found[41].split()[65:75]
    assert len(found[41].split()) == 140 and found.keys() == texts_of(single).keys()

    packed = stage("packing", spark, left).collect()
    assert {r.doc_id for r in packed} == found.keys() and all(r.offset + r.length <= 2048 for r in packed)


def test_empty_table(spark, docs_of, tmp_path):
    docs_of([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
