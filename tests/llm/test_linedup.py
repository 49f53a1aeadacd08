"""Removal of repeated runs of lines against a plain scan in document order."""

import re

import pytest

from strata.llm.linedup import remove_repeated_lines


def expected(rows, run):
    seen, out = {}, []
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = (text or "").split("\n")
        solid = [i for i, x in enumerate(lines) if x.strip(" ")]
        gone = set()
        for width in range(1, run + 1):
            for s in range(len(solid) - width + 1):
                window = tuple(lines[i] for i in solid[s:s + width])
                if width < run and sum(len(re.findall(r"\S+", x, re.ASCII)) for x in window) < 8:
                    continue
                if seen.setdefault(window, (doc_id, s)) != (doc_id, s):
                    gone.update(solid[s:s + width])
        out.append((doc_id, None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)))
    return sorted(out, key=str)


def found(df):
    return sorted({tuple(r) for r in df.select("doc_id", "text", "lines_removed").collect()}, key=str)


def test_odd_texts(docs_of):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\n\nc\nd\ny"), (3, None), (4, ""), (5, "b\nc"), (6, "z\n" * 40), (7, "q\na\nb\nc\nd\na\nb\nc"),
            (8, "\n\n \n"), (None, "c\nd\ny\nk"), (9, "d\ny\nk"), (10, "a\nb\nc\nd"), (10, "a\nb\nc\nd"), (11, "é\n1\n2\né\n1\n2\n")]
    docs = docs_of(rows).selectExpr("*", "7 as lines_removed", "8 as doc", "9 as starts", "array(1) as lines")
    for run in (2, 3):
        assert found(remove_repeated_lines(docs, run)) == expected(rows, run)
    out = remove_repeated_lines(docs)
    assert out.count() == len(rows)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "doc", "starts", "lines", "lines_removed"]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_short_runs_with_many_words(docs_of):
    long, half, other = ("w " * 8).strip(), "v " * 5, "u " * 4
    rows = [(1, long), (2, long), (3, f"head\n{long}\nend"), (4, f"{half}\n{other}"), (5, f"x\n\n{half}\n\n{other}\ny"), (6, half), (7, long[2:]),
            (8, long[2:]), (9, f"{long}\n{long}"), (10, f"head\n{long}")]
    got = found(remove_repeated_lines(docs_of(rows)))
    assert got == expected(rows, 3)
    assert {r[0]: r[2] for r in got} == {1: 0, 2: 1, 3: 1, 4: 0, 5: 2, 6: 0, 7: 0, 8: 0, 9: 2, 10: 2}


def test_a_text_of_very_many_lines(docs_of):
    # Made-up lines: the time for a text must not grow with the square of its lines.
    lines = [f"line {i} of a long list with enough words" if i % 3 else "-" for i in range(100_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(lines[70_000:70_100])), (3, "\n".join(["new", *lines[5:9], "end"]))]
    got = {r.doc_id: r.lines_removed for r in remove_repeated_lines(docs_of(rows)).select("doc_id", "lines_removed").collect()}
    assert got == {1: 0, 2: 100, 3: 4}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = found(remove_repeated_lines(docs))
    assert got == expected(rows, 3)
    assert sum(r[2] for r in got) > 100
