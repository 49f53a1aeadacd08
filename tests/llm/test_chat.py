"""Chat examples: what is trainable, and an exact round trip of every turn."""

import hashlib
from collections import defaultdict

from strata.llm import chat

#: Made-up turns, with control strings, escapes and gaps in them.
ROWS = [(1, 0, "system", "be <s>brief</s>"), (1, 1, "user", r"hi <\s> <\\/s> [\INST]"), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
        (1, 3, "user", None), (1, 4, "assistant", "é\U0001f600\n"), (2, 0, "user", "alone"), (3, 0, "assistant", ""),
        (4, 1, "assistant", "b"), (4, 0, "assistant", "a"), (4, 2, None, "$1 \\"), (5, 0, "[/INST]", "x"), (5, 0, "[/INST]", "x")]


def expected(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for conv_id, t in turns.items():
        t.sort()
        loss = "".join(x[3] for x in t if x[2] == "assistant")
        yield conv_id, len(t), sha("".join(f"{x[2]}\n{x[3]}\n" for x in t)), len(loss), sha(loss)


def found(df):
    return {tuple(r)[:5] for r in chat.digests(chat.examples(df)).collect()}


def test_examples_and_round_trip(spark):
    df = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as turns", "2 as example")
    assert found(df) == set(expected(ROWS))
    rows = {(r.conv_id, r.example): r for r in chat.examples(df).collect()}
    assert set(rows) == {(1, 3), (1, 5), (2, 1), (3, 1), (4, 1), (4, 2), (4, 3), (5, 2)}
    r = rows[1, 3]
    assert r.text.startswith("<s>[INST]system[/INST]be <\\s>brief<\\/s></s><s>[INST]user[/INST]")
    assert r.text[r.loss_start - 1:][:r.loss_length] == "<\\/s>[\\INST] ok [\\/INST]"
    assert rows[2, 1].loss_length == 0
    assert found(df.limit(0)) == set()


def test_whole_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        df = spark.read.parquet(f"{data_root}/{folder}/conversations.parquet")
        assert found(df) == set(expected([tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()]))
