"""License notices in documents: MinHash bands over text windows, then exact containment.

Texts and license templates are read as three-word shingles.  Overlapping
windows of a document's shingles are compared with equally long pieces of the
templates through MinHash values; the number of bands follows from how similar
the best window is at least, so that a notice is missed with the stated chance
at most.  Templates too short for that are looked up by each of their shingles,
which misses none.  A retrieved template counts if enough of its shingles lie in the part
of the document that the window points to.  Everything is Spark expressions,
and documents without a retrieved template never leave their task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payforge.llm.corpus import read_table

#: Shingles in a window, and from one window to the next.
WINDOW, STEP = 6, 3
#: The least similarity to find: a template of 3 shingles is half of a window that covers it.
LEAST_SIMILARITY = 0.5
#: Templates with fewer shingles are looked up shingle by shingle.
SHORTEST = math.ceil(LEAST_SIMILARITY * WINDOW)
#: Highest chance to miss a window of that similarity.
MISS_CHANCE = 0.001
BANDS = math.ceil(math.log(MISS_CHANCE) / math.log(1 - LEAST_SIMILARITY))
#: Share of a template's shingles that a notice must hold.
CONTAINMENT = 0.8

#: Common license notices.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "either version 3 of the License, or (at your option) any later version",
    ),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "either version 2 of the License, or (at your option) any later version",
    ),
    "BSD": (
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "All rights reserved": ("All rights reserved.",),
}

#: Hashes of the three-word shingles of a text, in order; words are letters and digits, joined by inner dots and hyphens.
_SHINGLES = r"""
transform(array(regexp_extract_all(lower(coalesce({text}, '')), r'[\p{{L}}\p{{N}}]+(?:[.-][\p{{L}}\p{{N}}]+)*', 0)),
  w -> if(size(w) < 3, array(), transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2]))))[0]
"""
#: Shingles `g` hashed anew for each band, and the MinHash values of the window at shingle `s` from these hashes `h`.
_HASHES = f"transform(sequence(1, {BANDS}), band -> transform(g, x -> xxhash64(x, band)))"
_LEAST = f"least({', '.join(f'get(row, s + {i})' for i in range(WINDOW))})"
_VALUES = f"transform(h, row -> {_LEAST})"
#: The shingles from one window's start to the next.
_OWN = f"slice(g, s + 1, {STEP})"


def template_table(spark: SparkSession, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """A row per template with its license and distinct shingles (`wanted`), and `values` of each of its pieces.

    The pieces of a template of fewer than SHORTEST shingles are these shingles.
    """
    rows = [(name, text) for name, texts in templates.items() for text in texts]
    table = spark.createDataFrame(rows, "license string, text string").withColumn("g", F.expr(_SHINGLES.format(text="text")))
    starts = f"sequence(0, greatest(size(g) - {WINDOW}, 0))"
    pieces = f"transform(array({_HASHES}), h -> transform({starts}, s -> struct(s as piece_at, {_VALUES} as values)))[0]"
    single = "transform(g, (x, i) -> struct(i as piece_at, array(x) as values))"
    pieces = f"if(size(g) < {SHORTEST}, {single}, {pieces})"
    found = table.filter("size(g) > 0").selectExpr("license", "array_distinct(g) as wanted", f"{pieces} as pieces").collect()
    return spark.createDataFrame(found, "license string, wanted array<long>, pieces array<struct<piece_at: int, values: array<long>>>")


def find_licenses(documents: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """A row per document and license found: `key`, license, containment and at_word (where the best match begins).

    `templates` comes from `template_table` and is as small as the given
    notices.  Null, empty and very short texts match nothing.  Rows with equal
    keys are reported as one document.
    """
    pieces = (
        templates.select("license", "wanted", F.explode("pieces").alias("piece"))
        .select("license", "wanted", "piece.piece_at", F.explode("piece.values").alias("value"))
    )
    short = f"size(wanted) < {SHORTEST}"
    listed = {
        kind: ", ".join(f"{r['value']}L" for r in pieces.filter(only).select("value").distinct().sort("value").collect())
        for kind, only in (("bands", f"not {short}"), ("shingles", short))
    }
    longest = templates.agg(F.max(F.size("wanted"))).first()[0] or 0
    # One expression, so the shingles are made once: the windows that share a value with a template, each with
    # the shingles around it that a match can lie in.
    around = longest + 2 * WINDOW
    windows = f"""
    transform(array({_SHINGLES.format(text=f"`{text}`")}), g -> transform(array({_HASHES}), h -> transform(
      filter(if(size(g) = 0, array(), sequence(0, size(g) - 1, {STEP})),
        s -> exists(h, row -> {_LEAST} in ({listed["bands"] or "null"})) or exists({_OWN}, x -> x in ({listed["shingles"] or "null"}))),
      s -> struct(s, greatest(s - {around}, 0) as first, concat({_VALUES}, {_OWN}) as values,
                  slice(g, greatest(s - {around}, 0) + 1, {2 * around}) as near)))[0])[0]
    """
    begin = f"greatest(s - piece_at - {WINDOW}, 0)"
    matches = (
        # The outer form keeps Spark from working out the windows a second time to drop texts without any.
        documents.select(F.col(key).alias("_key"), F.explode_outer(F.expr(windows)).alias("_window"))
        .filter("_window is not null")
        .select("_key", "_window.*")
        .withColumn("value", F.explode("values"))
        .join(F.broadcast(pieces), "value")
        .withColumn("part", F.expr(f"slice(near, {begin} - first + 1, size(wanted) + {2 * WINDOW})"))
        .withColumn("containment", F.expr("size(array_intersect(wanted, part)) / size(wanted)"))
        .filter(F.col("containment") >= CONTAINMENT)
        .withColumn("at_word", F.expr(f"{begin} + array_position(transform(part, x -> array_contains(wanted, x)), true) - 1"))
    )
    best = F.max(F.struct("containment", (-F.col("at_word")).alias("before")))
    return (
        matches.groupBy("_key", "license")
        .agg(best.alias("best"))
        .select(F.col("_key").alias(key), "license", "best.containment", (-F.col("best.before")).alias("at_word"))
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return find_licenses(read_table(spark, folder, "documents"), template_table(spark))
