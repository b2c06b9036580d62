"""Licenses in documents, by MinHash bands and exact containment.

Short notices, usual headers and whole license texts are looked for.  Documents
are cut into overlapping windows of words, and longer templates into parts that
fit into a window whole.  A window and a part become candidates if one of 32
minimum hashes of their word pairs agrees; a part that stands in a window makes
up at least a tenth of both together, so it is missed with a chance of under
4 %, and under 0.2 % in the two windows that usually hold it.  Candidates are
confirmed by the exact share of the template's word pairs that the window, or
for longer templates a run of neighbouring windows, contains.

Everything is SQL expressions and one join with the fixed table of templates.
"""

from __future__ import annotations

import re
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.session import read_table

#: Short notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "CC-BY-4.0": "This work is licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
}
#: Least share of a notice's word pairs in a window.
CONTAINMENT = 0.8
#: Words in a window and from one window to the next.
WINDOW, STRIDE = 32, 16
BANDS = 32
#: Word pairs in a part of a longer template.
PART_PAIRS = 16
#: Windows of one license text lie no further apart, and share so many pairs with it.
_GAP, _LEAST_SHARED = 8 * STRIDE, 4


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+"),
                    lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(F.slice(words, F.lit(1), F.greatest(
        F.size(words) - 1, F.lit(0))), F.slice(words, F.lit(2), F.greatest(
            F.size(words) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b)))


def _bands(pairs: Column) -> Column:
    """The minimum of the pairs' hashes under each of the bands' seeds."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda seed: F.struct(
        seed.alias("band"), F.array_min(F.transform(pairs, lambda p: F.xxhash64(p, seed)))
        .alias("least")))


def license_texts() -> list[tuple[str, str]]:
    """Whole license texts and usual headers with their SPDX identifiers."""
    files = resources.files("lakeload.llm").joinpath("licenses").iterdir()
    return sorted((f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8"))
                  for f in files if f.name.endswith(".txt"))


def _word_pairs(text: str) -> list[tuple[str, str]]:
    words = re.findall("[a-z0-9]+", text.lower())
    return list(zip(words, words[1:]))


def _may_hold(text: Column, templates: list[list[tuple[str, str]]], containment: float) -> Column:
    """False only where no template can be contained: of its longest pairs of
    words, as many as may be missing and one more, at least one must stand there."""
    telling: dict[str, dict[str, set[str]]] = {}
    for pairs in templates:
        own = sorted(set(pairs), key=lambda p: (-len(p[0] + p[1]), p))
        for a, b in own[:int((1 - containment) * len(own) + 1e-9) + 1]:
            telling.setdefault(a[0], {}).setdefault(a[1:], set()).add(b)
    # By first letters, so that most words are passed over at once.
    return F.lower(text).rlike("(?<![a-z0-9])(?:" + "|".join(
        f"{letter}(?:" + "|".join(f"{rest}[^a-z0-9]+(?:{'|'.join(sorted(after))})"
                                  for rest, after in sorted(words.items())) + ")"
        for letter, words in sorted(telling.items())) + ")")


def _parts(spark: SparkSession, templates: list[tuple[str, list[tuple[str, str]]]],
           containment: float) -> DataFrame:
    """The bands of all parts, each with the pairs that a window around it can
    share with the template, and the templates that hold most of this one."""
    rows = []
    for number, (license, pairs) in enumerate(templates):
        own = set(pairs)
        like = [k for k, (other, theirs) in enumerate(templates) if other != license
                and len(own & set(theirs)) >= containment * len(own)]
        for at in range(0, len(pairs), PART_PAIRS):
            around = pairs[max(0, at - WINDOW):at + PART_PAIRS + WINDOW]
            part = pairs[at:at + PART_PAIRS]
            rows.append({"template": number, "license": license, "pairs_in_all": len(own),
                         "long": len(pairs) > PART_PAIRS, "like": like,
                         "a": [p[0] for p in part], "b": [p[1] for p in part],
                         "c": [p[0] for p in around], "d": [p[1] for p in around]})
    kinds = pa.schema([("template", pa.int32()), ("license", pa.string()),
                       ("pairs_in_all", pa.int32()), ("long", pa.bool_()),
                       ("like", pa.list_(pa.int32())),
                       *((c, pa.list_(pa.string())) for c in "abcd")])

    def hashed(first: str, second: str) -> Column:
        return F.array_distinct(F.zip_with(first, second, lambda a, b: F.xxhash64(a, b)))

    return (spark.createDataFrame(pa.Table.from_pylist(rows, kinds))
            .select("template", "license", "pairs_in_all", "long", "like",
                    hashed("c", "d").alias("wanted"), F.inline(_bands(hashed("a", "b")))))


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None, *,
                    id_col: str = "doc_id", text_col: str = "text",
                    containment: float = CONTAINMENT) -> DataFrame:
    """The licenses that each text contains: id, ``license``, ``containment`` and
    ``word``, where the best window starts.  Without ``notices``, all of
    ``NOTICES`` and ``license_texts()`` are looked for; they can have any length
    from 3 words.  Of licenses with nearly the same text, the best match counts.

    Null and empty texts contain none.  Every text is scanned on its
    own; findings of rows that repeat an id are reported together, and a null id is
    an id like any other.  Other columns are not read.
    """
    texts = list(notices.items()) if notices else [*NOTICES.items(), *license_texts()]
    templates = [(license, _word_pairs(text)) for license, text in texts]
    parts = _parts(docs.sparkSession, templates, containment)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW + STRIDE - 1, F.lit(0)),
                        F.lit(STRIDE))
    windows = (docs.where(_may_hold(F.col(text_col), [p for _, p in templates], containment))
               .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("row"),
                       _words(F.col(text_col)).alias("words"))
               .select("id", "row", "words", F.explode(starts).alias("word"))
               .select("id", "row", "word", _pairs(F.slice("words", F.col("word") + 1, F.lit(WINDOW)))
                       .alias("pairs"))
               .select("id", "row", "word", "pairs", F.inline(_bands(F.col("pairs")))))
    # The table of templates is fixed, with BANDS rows for each part.
    about = ["id", "row", "template", "license", "pairs_in_all", "like"]
    met = windows.join(F.broadcast(parts), ["band", "least"]).select(
        *about, "long", "word", F.array_intersect("pairs", "wanted").alias("shared")).where(
            F.when(F.col("long"), F.size("shared") >= _LEAST_SHARED)
            .otherwise(F.size("shared") >= containment * F.col("pairs_in_all")))
    reading = Window.partitionBy("id", "row", "template").orderBy("word")
    apart = F.col("word") - F.lag("word").over(reading) > F.when(F.col("long"), _GAP).otherwise(0)
    found = (met.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("run", F.sum("new").over(reading))
             .groupBy(*about, "run")
             .agg(F.min("word").alias("word"), F.max("word").alias("last"), (F.size(
                 F.array_distinct(F.flatten(F.collect_list("shared")))) / F.col("pairs_in_all"))
                 .alias("containment"))
             .where(F.col("containment") >= containment))
    rank = F.struct("containment", "pairs_in_all", "template", "license", "word", "last", "like")
    best = found.groupBy("id", "row").agg(F.collect_list(rank).alias("all")).select("id", F.inline(F.filter(
        "all", lambda x: ~F.exists("all", lambda y: F.array_contains(x["like"], y["template"])
                                   & (y["word"] <= x["last"]) & (x["word"] <= y["last"])
                                   & (F.struct(y["containment"], y["pairs_in_all"])
                                      > F.struct(x["containment"], x["pairs_in_all"]))))))
    return (best.groupBy("id", "license")
            .agg(F.max("containment").alias("containment"),
                 F.min_by("word", F.struct(-F.col("containment"), F.col("word"))).alias("word"))
            .withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_table(spark, tables_dir, "documents"))
