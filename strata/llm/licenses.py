"""Licence notices and licence texts inside documents."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import bound

#: Standard short notices and the opening grants of common licences.
TEMPLATES = {
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction",
    "Apache-2.0": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation",
}
SHINGLE = 5
#: Bands of one minimum each. Where a template is contained, its nearest window is at least 60 % similar, so all
#: bands miss it once in 1,500 cases. Templates of fewer than eight shingles are looked for at every place, where
#: their window is the same set, so one band finds them always.
BANDS = 8
_random = random.Random(29)
SEEDS = [_random.getrandbits(63) for _ in range(BANDS)]


def shingles(text: Column) -> Column:
    """Hashes of all runs of SHINGLE words (letters and digits, lower case), in order."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return bound(F.transform(words, lambda w: F.xxhash64(w)), lambda hashed: F.when(F.size(hashed) >= SHINGLE, F.transform(
        F.sequence(F.lit(1), F.size(hashed) - (SHINGLE - 1)), lambda i: F.xxhash64(F.slice(hashed, i, SHINGLE)))))


def minima(values: Column, width: int, step: int) -> Column:
    """The MinHash choices of all windows of ``width`` shingles, ``step`` apart.

    A band orders the shingles by their hash with some bits flipped and keeps the first. Minimums of
    blocks of ``step`` shingles are taken once and serve every window they lie in.
    """
    def band(seed: int) -> Column:
        if width == 1:
            return values
        flipped = F.transform(values, lambda x: x.bitwiseXOR(F.lit(seed)))
        blocks = flipped if step == 1 else bound(flipped, lambda v: F.transform(
            F.sequence(F.lit(0), F.ceil(F.size(v) / step).cast("int") - 1), lambda i: F.array_min(F.slice(v, i * step + 1, step))))
        return bound(blocks, lambda v: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(v) - (width // step - 1), F.lit(1))),
            lambda i: F.array_min(F.slice(v, i, width // step)).bitwiseXOR(F.lit(seed))))

    return F.flatten(F.array(*[band(seed) for seed in (SEEDS if width > 4 else SEEDS[:1])]))


def window_of(size: int) -> tuple[int, int]:
    """Width and step of the windows that look for a template of ``size`` shingles."""
    width = 1 << max(0, min(size, 32).bit_length() - 1)
    return width, max(1, width // 4)


def scan(docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text",
         contained: float = 0.8) -> DataFrame:
    """Documents that contain a licence template, by at least ``contained`` of its five-word shingles.

    Documents that share no shingle with any template can't contain one and are passed over. In the
    others, overlapping windows as wide as the templates they look for are reduced to MinHash
    choices, and a document whose choices meet those of a template's windows is compared with it in
    full. ``templates`` maps names to texts of five words or more; they are part of the plan, so they
    should number in the hundreds at most. Nothing is shuffled.

    Returns a row for each match: ``doc_id``, ``license``, ``containment`` and ``first_word`` (place of
    the first matching shingle, from 1). Null, empty and short texts match nothing; repeated rows
    are reported as often as they occur; other columns are not read.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(list((templates or TEMPLATES).items()), "license string, text string")
    known = known.select("license", F.array_distinct(shingles(F.col("text"))).alias("own")).where("own is not null").collect()
    keys: dict = {}
    for row in known:
        keys.setdefault(window_of(len(row["own"])), {})[row["license"]] = template_keys(row["own"], window_of(len(row["own"]))[0])
    if not keys:
        raise ValueError(f"no template has {SHINGLE} words")

    def retrieved(found: Column) -> Column:
        """For each window width, the document's choices that some template has made too."""
        return F.struct(*[F.filter(minima(found, *window), lambda x: x.isin(sorted({k for ks in own.values() for k in ks}))).alias(f"w{window[0]}")
                          for window, own in keys.items()])

    def verified(found: Column, choices: Column) -> Column:
        """Each template that was retrieved and is contained."""
        checks = []
        for row in known:
            own, window = row["own"], window_of(len(row["own"]))
            near = F.arrays_overlap(choices[f"w{window[0]}"], F.array(*map(F.lit, keys[window][row["license"]])))
            match = bound(F.array_intersect(F.array(*map(F.lit, own)), found), lambda shared: F.when(
                F.size(shared) >= contained * len(own),
                F.struct(F.lit(row["license"]).alias("license"), (F.size(shared) / len(own)).alias("containment"),
                         F.array_min(F.transform(shared, lambda x: F.array_position(found, x))).alias("first_word"))))
            checks.append(F.when(near, match))
        return F.array_compact(F.array(*checks))

    every = F.array(*map(F.lit, sorted({x for row in known for x in row["own"]})))
    matches = bound(shingles(F.col("text")), lambda found: F.when(
        F.arrays_overlap(found, every), bound(retrieved(found), lambda choices: verified(found, choices))))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return texts.select("doc_id", F.explode(matches).alias("match")).select("doc_id", "match.*")


def template_keys(own: list[int], width: int) -> list[int]:
    """The MinHash choices of every window of a template."""
    windows = [own[i:i + width] for i in range(len(own) - width + 1)]
    return sorted({min(w, key=lambda x: x ^ seed) for w in windows for seed in SEEDS})
