"""Licence scan against exact containment of every template in every document."""

import re

from strata.llm import licenses


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    own = {name: shingles(text) for name, text in licenses.TEMPLATES.items()}
    return sorted(((i, name) for i, t in rows for name, s in own.items() if len(s & shingles(t)) >= 0.8 * len(s)), key=str)


def test_odd_texts(docs_of):
    filler, apache = "some other words here and there " * 30, licenses.TEMPLATES["GPL"]
    rows = [(1, None), (2, ""), (3, "MIT License"), (4, filler + apache.upper() + filler), (5, filler), (6, "x " * 9000 + "released UNDER the mit-license"),
            (7, apache.replace("Free Software", "Open Code")), (8, apache[:60]), (None, "Licensed under CC BY-NC 4.0.")]
    rows += [(i, "w " * i + licenses.TEMPLATES["BSD"] + " more text follows" * 9) for i in range(20, 60)]
    docs = docs_of(rows).selectExpr("*", "1 as found", "2 as license")
    got = licenses.scan(docs).collect()
    assert sorted(((r.doc_id, r.license) for r in got), key=str) == expected(rows)
    assert {r.first_word for r in got if r.doc_id in (20, 21)} == {21, 22}
    assert licenses.scan(docs.limit(0)).count() == 0


def test_partly_contained_templates(docs_of):
    # Made-up texts: long templates whole, cut at either end or with one word changed, at many places.
    assert len(set(licenses.SEEDS)) == licenses.BANDS
    rows = []
    for name in ("BSD", "Apache-2.0", "GPL", "MIT"):
        words = licenses.TEMPLATES[name].split()
        parts = [words, words[2:], words[:-2], words[1:-1], words[:9] + ["changed"] + words[10:], words[:-4] + ["changed"] + words[-3:]]
        for place in range(40):
            for part in parts:
                n = len(rows)
                rows.append((n, " ".join([f"a{n}x{i}" for i in range(place)] + part + [f"b{n}x{i}" for i in range(50)])))
    got = sorted(((r.doc_id, r.license) for r in licenses.scan(docs_of(rows)).collect()), key=str)
    assert got == expected(rows) and len(got) > 500


def test_whole_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = sorted(((r.doc_id, r.license) for r in licenses.scan(docs).collect()), key=str)
    assert got == expected(rows) and len(got) > 5
