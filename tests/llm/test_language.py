"""Language identification: held-out accuracy, mixed texts, and the path search against brute force."""

from itertools import product

import numpy as np

from strata.llm import language
from strata.llm.jobs import document_languages


def test_held_out_accuracy(spark, sf_dir):
    truth = dict(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang").collect())
    rows = document_languages(spark, sf_dir).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r.held_out]
    assert 150 < len(held) < 350 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)


def test_odd_texts_and_spans(spark, docs_of):
    train = [(1, "the house and the garden with that thing"), (2, "this is the other one"), (3, "дом и сад это он")]
    labelled = docs_of(train).drop("lang").selectExpr("*", "if(doc_id = 3, 'ru', 'en') as lang").union(docs_of([(9, None)]).selectExpr("doc_id", "text", "source", "n_chars", "lang"))
    model = language.fit(labelled)
    assert model.languages == ["en", "ru"]
    texts = {1: None, 2: "", 3: "12 !?", 4: "the thing", 5: "это сад", 6: "the house and the thing это сад и дом the other", 7: "the " * 3000, 8: "\u2764\ufe0f 5\u0301", None: "THE"}
    docs = docs_of(list(texts.items())).selectExpr("*", "1 as lang_pred", "2 as spans")
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "ru", 6: "en", 7: "en", 8: "und", None: "en"}
    assert [(s.lang, s.words) for s in got[6].spans] == [("en", 5), ("ru", 4), ("en", 2)]
    assert got[3].score == 0 and got[4].score == 1
    assert language.identify(docs.limit(0), model).count() == 0
    nothing = language.fit(labelled.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_best_path_matches_every_path():
    rng = np.random.default_rng(1)
    lengths = [1, 5, 3, 6]
    scores, text_of = rng.normal(size=(sum(lengths), 3)) * 3, np.repeat(np.arange(4), lengths)
    got, at = language.best_path(scores, text_of, 2.0), 0
    for n in lengths:
        part = scores[at:at + n]
        worth = lambda p: sum(part[i, s] for i, s in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
        assert tuple(got[at:at + n]) == max(product(range(3), repeat=n), key=worth)
        at += n


def test_rare_language_stays_in_the_sample(spark):
    # Made-up texts: one language has a thousand times the rows of the others.
    rows = [(f"common words number {i}", "en") for i in range(3000)] + [(f"{w} seltene", w) for w in ("xa", "xb", "xc")]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), most_rows=100)
    assert model.languages == ["en", "xa", "xb", "xc"]
