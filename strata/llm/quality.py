"""Quality rules whose cutoffs are proven on labelled documents to spare good ones."""

from __future__ import annotations

from math import lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import SPREAD, hash_words, mixed, words_of

SYMBOLS, SPACES = "#*$%&|<>", " \t\n\v\f\r"
#: Steps that each rule's statistic, a share from 0 to 1, is measured in.
STEPS = 200
#: Rules: a document fails one when its statistic lies over the cutoff.
RULES = {
    "symbols": "n_symbols / word_chars",
    "marks": "n_marks / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "long_words": "word_chars / (n_words * 50)",
}
#: Labels that documents are counted by.
KINDS = ["bad", "unlabelled", "good quarter", "good"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_capitals"]
MARK = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])
CAPITAL = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that the text holds twice or more."""
    if len(words) <= width:
        return 0
    hashes = hash_words(words)
    windows = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        windows = mixed(windows * SPREAD + hashes[i:len(windows) + i])
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    change[starts] += 1
    change[starts + width] -= 1
    return int((np.cumsum(change) > 0).sum())


def counts_of(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text."""
    text = text or ""
    raw = text.encode()
    words, lines = words_of(raw), [x for x in raw.split(b"\n") if x.strip()]
    data = np.frombuffer(raw, np.uint8)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), int(MARK[data].sum()), int(CAPITAL[data].sum()))


def measure(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """``doc_id``, ``stratum`` and the COUNTS of every whole text."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(stratum_col).cast("string").alias("stratum"), F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            table = np.array([counts_of(t) for t in batch.column(2).to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, table.T.copy())],
                                             ["doc_id", "stratum", *COUNTS])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, stratum string, " + ", ".join(f"{c} long" for c in COUNTS))


def chance_of_at_most(k: int, n: int, p: float) -> float:
    """Probability that ``n`` trials with chance ``p`` succeed ``k`` times or fewer."""
    logs = [lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log(1 - p) for i in range(k + 1)]
    return float(np.exp(logs).sum())


def safe_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> int | None:
    """The cutoff that separates ``bad`` from ``good`` best among those proven safe, or None.

    ``good`` and ``bad`` hold the number of labelled documents at each step. Safe means: were the
    chance of a good document to lie over the cutoff more than ``risk``, then so few of them over it
    would turn up with a probability of at most ``error``. Cutoffs are tested from lenient to strict
    until one fails, which needs no correction for their number.
    """
    total, best, chosen = int(good.sum()), 0.0, None
    over_good, over_bad = (np.append(np.cumsum(x[::-1])[::-1], 0)[1:] for x in (good, bad))
    for step in range(len(good) - 1, -1, -1):
        if over_good[step] > risk * total or chance_of_at_most(int(over_good[step]), total, risk) > error:
            break
        gain = over_bad[step] / max(1, bad.sum()) - over_good[step] / max(1, total)
        if gain > best:
            best, chosen = gain, step
    return chosen


def lenient_to_strict(bad: np.ndarray, others: np.ndarray) -> list[tuple[str, int]]:
    """Cutoffs of all rules in the order to tighten them: first those that catch most ``bad`` documents for each other one.

    Both tables hold the number of documents by rule and step.
    """
    order = []
    for rule, b, o in zip(RULES, bad, others):
        over_bad, over_others = (np.append(np.cumsum(x[::-1])[::-1], 0)[1:] / max(1, x.sum()) for x in (b, o))
        step = STEPS
        while over_bad[step] < over_bad[0]:
            worth = (over_bad[:step] - over_bad[step]) / (over_others[:step] - over_others[step] + 1 / max(1, o.sum()))
            step = int(np.flatnonzero(worth == worth.max())[-1])
            order.append((-worth.max(), rule, step))
    return [(rule, step) for _, rule, step in sorted(order, key=lambda x: x[0])]


def cutoffs(measured: DataFrame, labels: DataFrame, risk: float, error: float) -> dict[str | None, dict[str, int]]:
    """Proven cutoffs by stratum and rule; ``error`` is shared out over the strata.

    Each stratum has one sequence of combined cutoffs, where a document fails if any rule fails, so
    the whole ``risk`` goes to one test. The sequence must not depend on the good documents that test
    it: it is laid by the bad and the unlabelled ones. Where the unlabelled are fewer than a quarter
    of the good ones, such a quarter helps to lay it and is left out of the test.

    Spark counts documents by stratum, label and step; only those counts come back.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null").distinct()
    kind = (F.when(F.col("quality").isNull(), KINDS.index("unlabelled")).when(F.col("quality") <= 0, KINDS.index("bad"))
            .when(F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0, KINDS.index("good quarter")).otherwise(KINDS.index("good")))
    rows = measured.join(known, "doc_id", "left").select("stratum", kind.alias("kind"), F.array(*map(step_of, RULES)).alias("steps"))
    tables: dict = {}
    for row in rows.select("stratum", "kind", F.posexplode("steps").alias("rule", "step")).groupBy("stratum", "kind", "rule", "step").count().collect():
        tables.setdefault(row["stratum"], np.zeros((len(KINDS), len(RULES), STEPS + 1), np.int64))[row["kind"], row["rule"], row["step"]] += row["count"]

    orders, tested = {}, {}
    for stratum, (bad, unlabelled, quarter, good) in tables.items():
        if (quarter + good).any():
            few = 4 * unlabelled[0].sum() < (quarter + good)[0].sum()
            orders[stratum] = lenient_to_strict(bad, unlabelled + quarter if few else unlabelled)
            tested[stratum] = [KINDS.index("good")] if few else [KINDS.index("good"), KINDS.index("good quarter")]
    places = rows.sparkSession.createDataFrame([(s, places_of(order)) for s, order in orders.items()], "of string, places array<array<int>>")
    place = F.array_max(F.transform("steps", lambda step, i: F.col("places")[i][step]))
    counted = {s: np.zeros((len(KINDS), len(order) + 1), np.int64) for s, order in orders.items()}
    for row in (rows.join(F.broadcast(places), F.col("stratum").eqNullSafe(F.col("of"))).groupBy("stratum", "kind", place.alias("place"))
                .count().collect()):
        counted[row["stratum"]][row["kind"], row["place"]] += row["count"]

    found = {}
    for stratum, table in counted.items():
        cutoff = safe_cutoff(table[tested[stratum]].sum(0), table[KINDS.index("bad")], risk, error / len(counted))
        found[stratum] = {} if cutoff is None else dict(orders[stratum][:len(orders[stratum]) - cutoff])
    return found


def places_of(order: list[tuple[str, int]]) -> list[list[int]]:
    """By rule and step: how many cutoffs of ``order`` are left when a document first fails, itself included; 0 if it never does."""
    places = np.zeros((len(RULES), STEPS + 1), np.int64)
    for left, (rule, step) in enumerate(reversed(order), 1):
        places[list(RULES).index(rule), step + 1:] = left
    return places.tolist()


def step_of(rule: str):
    """A rule's statistic in steps; 0 for a text without words."""
    return F.coalesce(F.least(F.floor(F.expr(f"try_divide({RULES[rule].replace(' / ', ', ', 1)})") * STEPS), F.lit(STEPS)), F.lit(0)).cast("int")


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
          risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Which documents pass the base rules and the rules learned from ``labels`` (``doc_id``, ``quality`` 1 or 0).

    Base rules: at least 10 words, and at most 20 % of the words in repeated five-word windows. The
    learned cutoffs, one a rule and stratum, together reject at most a share ``risk`` of a stratum's
    good documents; the promises for all strata hold together with a probability of ``1 - error`` or
    more. That takes about 220 good labels in each of four strata, or 290 if nearly all documents are
    labelled; a stratum with too few has no cutoffs, and only the base rules judge it.

    Returns ``doc_id``, the COUNTS, ``base_failed``, ``failed`` (names of the learned rules it fails)
    and ``kept``. Null texts count as empty; null strata are one stratum; repeated rows are judged alike.
    """
    measured = stored(measure(docs, id_col, text_col, stratum_col), "counts")
    found = cutoffs(measured, labels, risk, error)
    limits = docs.sparkSession.createDataFrame([(s, c) for s, c in found.items() if c], "stratum string, cutoffs map<string, int>")
    joined = measured.join(F.broadcast(limits), measured["stratum"].eqNullSafe(limits["stratum"]), "left")
    failed = F.array_compact(F.array(*[F.when(step_of(rule) > F.col("cutoffs")[rule], rule) for rule in RULES]))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return joined.select("doc_id", *COUNTS, base.alias("base_failed"), failed.alias("failed"),
                         (~base & (F.size(failed) == 0)).alias("kept"))
