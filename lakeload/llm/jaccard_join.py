"""Grouped prefix join: documents whose word 5-grams overlap by 75 % or more.

Each text becomes the set of its distinct word shingles, ordered from rare to
common.  Two sets that are similar enough must share one of their rarest
shingles, the prefix, so only texts that meet there are compared.

* Equal sets collapse into one text, and texts with the same prefix and size
  into one group; groups, not documents, enter the index of prefix shingles.
* First the members of a group are compared with its smallest member only, and
  every group with the few groups of other components that it shares most of
  its prefix with.  This is repeated while many components grow together, so a
  family of near copies becomes one component without comparing all its pairs.
* Then every pair that still lies in different components and shares enough of
  its prefixes is compared, so no link between components is missed.

All comparisons are exact, on whole sets of 64-bit shingle hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.components import connected_components
from lakeload.llm.words import mix, shingles, small_batches, word_hashes
from lakeload.session import materialize, new_work_dir, read_table

WORDS = 5
#: Least similarity, in percent.
PERCENT = 75
#: Shingle frequencies are counted in so many classes, whatever the input.
CLASSES = 1 << 16
#: Groups that each group is compared with in a round, before all that remain.
CLOSEST = 3
#: Least part of its prefix that a group meets elsewhere to take part in rounds.
PROMISING = 0.4
#: Rounds end once one finds so many times fewer links than the first.
SLOWDOWN = 10
#: Ids of texts to compare are broadcast up to this number, and joined beyond it.
BROADCAST_ROWS = 1_000_000


def _classes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def shingle_frequencies(docs: DataFrame, n: int = WORDS) -> np.ndarray:
    """How many shingles of all documents fall into each class of hashes.  A
    shingle in very many documents makes its class stand out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES, dtype=np.int64)
        for batch in batches:
            for words in word_hashes(batch["text"]):
                total += np.bincount(_classes(shingles(words, n)), minlength=CLASSES)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])],
                                         ["class", "n"])

    rows = (docs.select("text").mapInArrow(count, "class bigint, n bigint")
            .groupBy("class").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(CLASSES, dtype=np.int64)
    total[rows["class"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return total


def prefix_size(n: int | Column, percent: int) -> int | Column:
    """Rarest shingles among which a similar set must share at least one."""
    return (n * (100 - percent) - n * (100 - percent) % 100) / 100 + 1


def shingle_prefixes(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: ``size`` of its set, ``set_key`` and ``group_key`` (digests
    of the set and of size and prefix) and the ``prefix`` itself."""
    shared = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, n))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in batches:
            sizes, keys, groups, prefixes = [], [], [], []
            for words in word_hashes(batch["text"]):
                found = shingles(words, n)
                kept = int(prefix_size(len(found), percent)) if len(found) else 0
                order = np.lexsort((found, frequency[_classes(found)]))
                rare = found[order[:kept]]
                sizes.append(len(found))
                keys.append(mix(found).sum(dtype=np.uint64))
                groups.append(mix(rare).sum(dtype=np.uint64) ^ np.uint64(len(found)))
                prefixes.append(rare.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()),
                 pa.array(np.array(keys, np.uint64).view(np.int64)),
                 pa.array(np.array(groups, np.uint64).view(np.int64)),
                 pa.array(prefixes, pa.list_(pa.int64()))],
                ["id", "size", "set_key", "group_key", "prefix"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(find, f"id {id_type}, size bigint, set_key bigint, group_key bigint, "
                                 "prefix array<bigint>")


def _shared_enough(pairs: DataFrame, percent: int) -> DataFrame:
    """Drop pairs (``size_a``, ``size_b``, ``shared`` prefix shingles) whose
    sets cannot be similar enough even if all other shingles agree."""
    a, b = F.col("size_a"), F.col("size_b")

    def beyond(size: Column) -> Column:
        return F.floor((size * percent + 99) / 100) - 1

    least = F.ceil((a + b) * percent / (100 + percent) - F.lit(1e-9))
    return pairs.where((F.least(a, b) * 100 >= F.greatest(a, b) * percent)
                       & (F.col("shared") + F.greatest(beyond(a), beyond(b)) >= least))


def _whole_sets(keys: DataFrame, texts: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """``set_key`` and ``shingles`` (sorted 64-bit hashes) for the wanted keys,
    from one document of each."""
    owners = (texts.join(keys, "set_key", "left_semi").groupBy("set_key")
              .agg(F.min("first").alias("owner")).select("owner").distinct())
    owners = materialize(owners, new_work_dir(docs.sparkSession, "compared-texts"))
    if owners.count() <= BROADCAST_ROWS:
        owners = F.broadcast(owners)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(words, n) for words in word_hashes(batch["text"])]
            digests = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests.view(np.int64)), pa.array([s.tobytes() for s in sets],
                                                            pa.binary())], ["set_key", "shingles"])

    picked = docs.join(owners, docs["id"].eqNullSafe(F.col("owner")), "left_semi")
    return picked.select("text").mapInArrow(whole, "set_key bigint, shingles binary")


def similar_pairs(pairs: DataFrame, texts: DataFrame, docs: DataFrame, n: int = WORDS,
                  percent: int = PERCENT) -> DataFrame:
    """The pairs (``a``, ``b``) of set keys whose sets are similar enough,
    compared exactly.  ``pairs`` and ``texts`` must be stored tables."""
    keys = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    sets = materialize(_whole_sets(keys, texts, docs, n),
                       new_work_dir(docs.sparkSession, "compared-sets"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch["left"], batch["right"]):
                a = np.frombuffer(left.as_buffer(), np.uint64)
                b = np.frombuffer(right.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                common = int(np.count_nonzero(b[at] == a))
                kept.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(
                pa.array(kept, pa.bool_()))

    left = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b")
            .select("a", "b", "left", "right").mapInArrow(compare, "a bigint, b bigint"))


def _closest_groups(index: DataFrame, groups: DataFrame, roots: DataFrame | None,
                    turn: int, percent: int) -> DataFrame:
    """For every group the ``CLOSEST`` groups of other components that it meets
    most often, as pairs (``a``, ``b``) of their smallest members.  In each
    shingle's entry a group meets one with the smallest root or, if that is its
    own root, one with the greatest; every ``turn`` picks others among them."""
    if roots is None:
        rooted = groups.withColumn("root", F.col("hub"))
    else:
        rooted = (groups.join(roots, groups["hub"] == roots["node"], "left")
                  .withColumn("root", F.coalesce("root", "hub")))
    listed = index.join(rooted.select("group_key", F.struct(
        "root", F.xxhash64("hub", F.lit(turn)).alias("draw"), "hub", "size").alias("own")),
                        "group_key").select("shingle", "own")
    entry = Window.partitionBy("shingle")
    met = (listed.withColumn("low", F.min("own").over(entry))
           .withColumn("high", F.max("own").over(entry)).where("low.root < high.root")
           .withColumn("other", F.when(F.col("own.root") != F.col("low.root"), F.col("low"))
                       .otherwise(F.col("high")))
           .where(F.least("own.size", "other.size") * 100
                  >= F.greatest("own.size", "other.size") * percent)
           .groupBy(F.col("own.hub").alias("a"), F.col("other.hub").alias("b"),
                    prefix_size(F.col("own.size"), percent).alias("prefix"))
           .agg(F.count(F.lit(1)).alias("shared")))
    # Groups that meet others in a small part of their prefix wait for the end.
    promising = (met.groupBy("a", "prefix").agg(F.sum("shared").alias("all"))
                 .where(F.col("all") >= PROMISING * F.col("prefix")).select("a"))
    best = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
    return (met.join(promising, "a", "left_semi").withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= CLOSEST)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicate_components(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                              n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group documents that chains of similar texts connect.

    Returns one row per row of ``docs``: the id, ``n_shingles`` and
    ``component_id``, the smallest id in the document's component.  Texts of
    fewer than ``n`` words are one shingle; null texts and those without words
    have none and stay alone.  Rows without an id take part; a component with
    no id at all has a null ``component_id``.  Rows that repeat an id count as
    separate texts.  Other columns are not read.
    """
    spark = docs.sparkSession
    small_batches(spark)
    work = new_work_dir(spark, "jaccard-join")
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = materialize(shingle_prefixes(picked, n, percent), f"{work}/prefixes")
    texts = materialize(found.where("size > 0").groupBy("set_key", "group_key", "size")
                        .agg(F.min("id").alias("first")), f"{work}/texts")
    groups = texts.groupBy("group_key").agg(F.min("set_key").alias("hub"),
                                            F.first("size").alias("size"),
                                            F.count(F.lit(1)).alias("members"))

    # Prefix shingles in more than one group.
    entry = Window.partitionBy("shingle")
    index = materialize(
        found.select("group_key", F.explode("prefix").alias("shingle"))
        .withColumn("lowest", F.min("group_key").over(entry))
        .withColumn("highest", F.max("group_key").over(entry))
        .where("lowest < highest").select("shingle", "group_key").distinct(),
        f"{work}/index")

    pairs = materialize(
        texts.join(groups.where("members > 1").select("group_key", "hub"), "group_key")
        .where("set_key != hub").select(F.col("hub").alias("a"), F.col("set_key").alias("b"))
        .union(_closest_groups(index, groups, None, 0, percent)), f"{work}/pairs-0")
    links = [materialize(similar_pairs(pairs, texts, picked, n, percent), f"{work}/links-0")]
    at_first = found_now = links[0].count()
    while found_now * SLOWDOWN > at_first:
        roots = connected_components(reduce(DataFrame.union, links))
        pairs = materialize(_closest_groups(index, groups, roots, len(links), percent),
                            f"{work}/pairs-{len(links)}")
        links.append(materialize(similar_pairs(pairs, texts, picked, n, percent),
                                 f"{work}/links-{len(links)}"))
        found_now = links[-1].count()
    first_links = reduce(DataFrame.union, links)
    roots = connected_components(first_links)

    # Whatever still lies in different components but shares enough.
    meeting = (index.select("group_key").union(groups.where("members > 1").select("group_key"))
               .distinct())
    rooted = materialize(
        texts.join(meeting, "group_key", "left_semi")
        .join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
        .select("set_key", "group_key", "size", F.coalesce("root", "set_key").alias("root")),
        f"{work}/rooted")
    # Members of one group share their whole prefix, however much of it is listed.
    apart = index.select("shingle", "group_key", F.lit(1).alias("weight")).union(
        groups.where("members > 1").select(F.col("group_key").alias("shingle"), "group_key",
                                           F.col("size").alias("weight")))
    listed = apart.join(rooted, "group_key")
    open_entries = (listed.groupBy("shingle").agg(F.min("root").alias("low"),
                                                  F.max("root").alias("high"))
                    .where("low < high").select("shingle"))
    listed = materialize(listed.join(open_entries, "shingle", "left_semi"), f"{work}/open")
    a = listed.select("shingle", "weight", F.col("set_key").alias("a"), F.col("root").alias("root_a"),
                      F.col("size").alias("size_a"))
    b = listed.select("shingle", F.col("set_key").alias("b"), F.col("root").alias("root_b"),
                      F.col("size").alias("size_b"))
    rest = (a.join(b, "shingle").where("a < b and root_a != root_b")
            .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
            .groupBy("a", "b", "size_a", "size_b").agg(F.sum("weight").alias("shared")))
    pairs = materialize(_shared_enough(rest, percent).select("a", "b"), f"{work}/pairs-last")
    last_links = similar_pairs(pairs, texts, picked, n, percent)
    links = materialize(first_links.union(last_links), f"{work}/links-last")

    roots = connected_components(links).withColumnRenamed("node", "set_key")
    firsts = (texts.groupBy("set_key").agg(F.min("first").alias("first"))
              .join(roots, "set_key", "left")
              .withColumn("root", F.coalesce("root", "set_key")))
    lowest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    placed = firsts.join(lowest, "root").select("set_key", "component_id")
    return found.select("id", "size", "set_key").join(placed, "set_key", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
        .alias("component_id"))


def keep_one_per_component(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                           n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Drop every document that has a smaller id in its component; the columns
    stay as they are.  Rows without an id are kept, and so are all rows of an id
    that stays."""
    found = near_duplicate_components(docs, id_col=id_col, text_col=text_col, n=n,
                                      percent=percent)
    dropped = found.where(F.col("component_id") < F.col(id_col)).select(
        F.col(id_col).alias("__dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["__dropped"], "left_anti")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicate_components(read_table(spark, tables_dir, "documents"))
