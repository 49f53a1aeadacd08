"""Language of documents, and of the spans inside documents that mix languages."""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import sliced

UNKNOWN = "und"
#: First code points of blocks whose letters belong to one script, with the script's name.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
    (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
    (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "burmese"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1780, "khmer"), (0x1800, "mongolian"),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2C60, "latin"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"),
    (0xF900, "han"), (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"), (0x20000, "han"),
]
NAMES = sorted({name for _, name in SCRIPTS})
STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_OF = np.array([NAMES.index(name) for _, name in SCRIPTS])
#: Bytes of text whose letters, and whose words, are looked at in one go.
LETTER_BYTES, WORD_BYTES = 1_000_000, 8_000_000
#: Slots that letter triples are hashed to.
SLOTS = 1 << 16
#: Score of a language whose script a word doesn't use.
WRONG_SCRIPT = -60.0


#: What is found for each text.
FOUND = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()),
                   ("spans", pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())])))])


@dataclass(frozen=True)
class Model:
    languages: list[str]
    #: Log probability of each slot's letter triples in each language.
    triples: np.ndarray
    #: 0 where a language is written in a script, else WRONG_SCRIPT.
    scripts: np.ndarray


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point: 2 for a letter, 1 for a mark that joins letters, else 0."""
    kinds = {"L": 2, "M": 1}
    return np.array([kinds.get(unicodedata.category(chr(i))[0], 0) for i in range(0x110000)], np.uint8)


def letters_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts: triple slots of every letter, each word's first letter, its code point, and its text.

    A letter's triple is the letter with its neighbours, where the ends of a word count as a space.
    """
    lower = [(text or "").lower() for text in texts]
    points = np.frombuffer((" " + " ".join(lower) + " ").encode("utf-32-le"), np.uint32)
    kinds = letter_table()[points]
    inside = kinds > 0
    places = np.flatnonzero(inside)
    starts = np.flatnonzero(~inside[places - 1])
    if len(starts):  # marks alone, as after a symbol, are no word
        only_marks = np.maximum.reduceat(kinds[places], starts) < 2
        inside[places[np.repeat(only_marks, np.diff(np.append(starts, len(places))))]] = False
        places = np.flatnonzero(inside)
    points = np.where(inside, points, 32)
    mixed = points[places - 1] * np.uint32(0x9E3779B1) ^ points[places] * np.uint32(0x85EBCA6B) ^ points[places + 1] * np.uint32(0xC2B2AE35)
    slots = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    first = np.flatnonzero(~inside[places - 1])
    ends = np.cumsum([len(text) + 1 for text in lower])
    return slots, first, points[places[first]], np.searchsorted(ends, places[first] - 1, side="right")


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most_rows: int = 50_000) -> Model:
    """Letter statistics of each language, counted by Spark over about ``most_rows`` labelled texts at most.

    With more rows, each language has an equal part of that number; of a language with more, a hash of
    the text picks an even share, and a rarer one keeps all its rows. Rows without text or language
    are left out. Each task sends one count a language and slot, so what reaches the driver is
    bounded by the number of languages.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if sum(counts.values()) > most_rows:
        shares = [(lang, min(1_000_000, math.ceil(1_000_000 * most_rows / len(counts) / n))) for lang, n in counts.items()]
        rows = (rows.join(F.broadcast(labelled.sparkSession.createDataFrame(shares, "lang string, share long")), "lang")
                .where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share")).select("text", "lang"))

    def tally(batches):
        for part in (part for batch in batches for part in sliced(batch, 0, LETTER_BYTES)):
            texts, langs = part.column(0).to_pylist(), np.array(part.column(1).to_pylist())
            for lang in np.unique(langs):
                slots, first, points, _ = letters_of([texts[i] for i in np.flatnonzero(langs == lang)])
                scripts = SCRIPT_OF[np.searchsorted(STARTS, points, side="right") - 1]
                for kind, found in (("triple", slots), ("script", scripts)):
                    values, counts = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(values), "kind": [kind] * len(values),
                                                      "value": values.astype(np.int64), "n": counts})

    counted = (rows.mapInArrow(tally, "lang string, kind string, value long, n long")
               .groupBy("lang", "kind", "value").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    triples, scripts = np.full((SLOTS, len(languages)), 0.5), np.zeros((len(NAMES), len(languages)))
    for kind, table in (("triple", triples), ("script", scripts)):
        part = counted[counted["kind"] == kind]
        table[part["value"], np.searchsorted(languages, part["lang"])] += part["n"]
    share = scripts / np.maximum(scripts.sum(0), 1)
    return Model(languages, np.log(triples / triples.sum(0)).astype(np.float32), np.where(share >= 0.01, 0, WRONG_SCRIPT).astype(np.float32))


def best_path(scores: np.ndarray, text_of: np.ndarray, switch: float) -> np.ndarray:
    """Most likely language of every word, where each change of language inside a text costs ``switch``.

    Viterbi over all texts side by side: step t handles word t of every text that is long enough.
    """
    starts = np.flatnonzero(np.append(True, text_of[1:] != text_of[:-1]))
    lengths = np.diff(np.append(starts, len(text_of)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    own = np.arange(scores.shape[1], dtype=np.int16)
    back = np.zeros(scores.shape, np.int16)
    total = scores[starts]
    for t in range(1, lengths[0]):
        now = total[:running[t]]
        best = now.argmax(1)
        jump = now[np.arange(len(now)), best][:, None] - switch
        at = starts[:running[t]] + t
        back[at] = np.where(now >= jump, own, best[:, None])
        total[:running[t]] = np.maximum(now, jump) + scores[at]
    path, state = np.zeros(len(scores), np.int16), total.argmax(1)
    for t in range(lengths[0] - 1, -1, -1):
        at = starts[:running[t]] + t
        path[at] = state[:running[t]]
        state[:running[t]] = back[at, state[:running[t]]]
    return path


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", switch: float = 12.0) -> DataFrame:
    """Language of each whole text, and of its spans.

    Per word, the script narrows the languages and letter triples score them; the best path through
    the words with a penalty for each switch gives spans of one language. The text's language is the
    one with most letters.

    Returns ``doc_id``, ``lang_pred``, ``score`` (that language's share of the letters) and ``spans``
    (``lang`` and ``words`` of each, in order). Texts that are null or have no letter are ``und``
    with score 0, as is every text if the model has no language. Only the text is looked at.
    """
    return docs.select(F.col(id_col).alias("doc_id"), languages_of(model, switch)(text_col).alias("found")).select("doc_id", "found.*")


def languages_of(model: Model, switch: float = 12.0):
    """A column function that gives each text's ``lang_pred``, ``score`` and ``spans``, as :func:`identify` tells."""
    names = np.array([*model.languages, UNKNOWN])

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [label(part) for part in sliced(batch, 0, WORD_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], FOUND)

    def score(part):
        slots, first, points, text_of = letters_of(part.column(0).to_pylist())
        if not len(first):
            return np.zeros((0, len(model.languages)), np.float32), text_of, first
        script = SCRIPT_OF[np.searchsorted(STARTS, points, side="right") - 1]
        return np.add.reduceat(model.triples[slots], first) + model.scripts[script], text_of, np.diff(np.append(first, len(slots)))

    def label(batch):
        shares, spans, before, parts = np.zeros((len(batch), len(names))), [[] for _ in range(len(batch))], 0, []
        for part in sliced(batch, 0, LETTER_BYTES):
            scores, text_of, lengths = score(part)
            parts.append((scores, text_of + before, lengths))
            before += len(part)
        scores, text_of, lengths = map(np.concatenate, zip(*parts)) if parts else ([], [], [])
        del parts
        if len(scores) and model.languages:
            path = best_path(scores, text_of, switch)
            np.add.at(shares, (text_of, path), lengths)
            cuts = np.flatnonzero(np.append(True, (path[1:] != path[:-1]) | (text_of[1:] != text_of[:-1])))
            for text, lang, words in zip(text_of[cuts].tolist(), names[path[cuts]].tolist(), np.diff(np.append(cuts, len(path))).tolist()):
                spans[text].append({"lang": lang, "words": words})
        letters = shares.sum(1)
        best = np.where(letters > 0, shares.argmax(1), len(names) - 1)
        share = shares.max(1) / np.maximum(letters, 1)
        return pa.StructArray.from_arrays([pa.array(names[best].tolist(), pa.string()), pa.array(share), pa.array(spans, FOUND[2].type)],
                                          fields=list(FOUND))

    # Called once a row, even where a filter and a result both use it.
    return F.arrow_udf(run, "lang_pred string, score double, spans array<struct<lang: string, words: long>>").asNondeterministic()
