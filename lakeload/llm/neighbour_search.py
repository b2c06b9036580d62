"""Approximate nearest neighbours by inner product, with balanced posting lists.

Vectors are dealt to lists around centroids of about equally many vectors each;
a vector that lies between several centroids stands in all of their lists.  A
query reads only the lists whose centroid is hardly farther than the nearest one.
How much farther pays off depends on the data, so that ratio is fitted to a
sample.  Every query is compared exactly with all vectors of its lists, first of
the nearest lists; the others then only return what beats the best found there.

Centroids are found by walking a graph of neighbouring centroids in memory.
Their number is bounded; with more vectors the lists get longer, and long lists
are split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.words import small_batches
from lakeload.session import materialize, new_work_dir, read_table

#: Vectors for each centroid, and the greatest number of centroids.
LIST_ROWS, MAX_LISTS = 400, 4096
#: The index is fitted on about so many vectors, fewer if they are long.
SAMPLE_ROWS, SAMPLE_BYTES = 100_000, 64 << 20
#: A vector also joins lists whose centroid is farther by this factor, up to so many.
BOUNDARY, COPIES = 1.01, 4
#: Share of the true neighbours that the lists of a sampled query must hold.
RECALL = 0.96
#: Queries of the sample that the ratio is fitted on.
FITTED_QUERIES = 500
#: Neighbours of each centroid in the graph, and where a walk starts.
LINKS, STARTS = 24, 4
#: Lists of a query that are read before all others.
FIRST_LISTS = 8
#: Vectors and queries that are compared at once.
BLOCK_ROWS, BLOCK_QUERIES = 4096, 512


def balanced_centroids(x: np.ndarray, k: int) -> np.ndarray:
    """Means of ``k`` groups of nearly equal size.  Groups are halved between two
    means until there are enough."""
    draw = np.random.default_rng(7)

    def halved(rows: np.ndarray, k: int) -> Iterator[np.ndarray]:
        if k == 1:
            yield x[rows].mean(axis=0)
            return
        own = x[rows]
        a, b = own[draw.choice(len(own), 2, replace=False)]
        cut = len(rows) * (k // 2) // k
        for _ in range(8):
            order = np.argsort(own @ (b - a), kind="stable")
            a, b = own[order[:cut]].mean(axis=0), own[order[cut:]].mean(axis=0)
        yield from halved(rows[order[:cut]], k // 2)
        yield from halved(rows[order[cut:]], k - k // 2)

    return np.stack(list(halved(np.arange(len(x)), k)))


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


class CentroidGraph:
    """Centroids, each linked to its nearest ones.  Walks start at the nearest of
    a few landmarks, which lie all over the space."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        k = len(centroids)
        links = min(LINKS, k)
        self.links = np.concatenate([
            np.argpartition(_distances(centroids[at:at + 1024], centroids), links - 1,
                            axis=1)[:, :links] for at in range(0, k, 1024)])
        #: Neighbours in the list come from one half, so every few of them cover all.
        self.landmarks = np.arange(0, k, max(1, int(np.sqrt(k))))

    def within(self, x: np.ndarray, ratio: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block of rows, the distances to all centroids that the walk
        met (infinite for others) and which lie within ``ratio`` of the nearest."""
        for at in range(0, len(x), 1024):
            own = x[at:at + 1024]
            found = np.full((len(own), len(self.centroids)), np.inf)
            found[:, self.landmarks] = _distances(own, self.centroids[self.landmarks])
            starts = min(STARTS, len(self.landmarks))
            nearest = np.argpartition(found, starts - 1, axis=1)[:, :starts]
            left = np.zeros(found.shape, dtype=bool)
            np.put_along_axis(left, nearest, True, axis=1)
            walked = np.zeros_like(left)
            while left.any():
                walked |= left
                row, node = np.nonzero(left)
                near = self.links[node]
                ahead = np.zeros_like(left)
                ahead[np.repeat(row, near.shape[1]), near.ravel()] = True
                row, node = np.nonzero(ahead & np.isinf(found))
                found[row, node] = np.sqrt(((own[row] - self.centroids[node]) ** 2).sum(axis=1))
                reach = found.min(axis=1, keepdims=True) * max(ratio, 1.1)
                left = (found <= reach) & ~walked
            yield found, found <= found.min(axis=1, keepdims=True) * ratio

    def lists_for(self, x: np.ndarray, ratio: float
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, the lists to read for them, and whether to read those first."""
        out = [(np.empty(0, int), np.empty(0, int), np.empty(0, bool))]
        for n, (found, close) in enumerate(self.within(x, ratio)):
            row, node = np.nonzero(close)
            first = min(FIRST_LISTS, found.shape[1])
            reach = np.partition(found, first - 1, axis=1)[:, first - 1]
            out.append((row + 1024 * n, node, found[row, node] <= reach[row]))
        return tuple(map(np.concatenate, zip(*out)))

    def lists_of(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the lists that they stand in: the nearest, and for vectors
        on a boundary the next ones."""
        rows, lists, at = [], [], 0
        for found, close in self.within(x, BOUNDARY):
            if found.shape[1] > COPIES:
                farther = np.argpartition(found, COPIES - 1, axis=1)[:, COPIES:]
                np.put_along_axis(close, farther, False, axis=1)
            row, node = np.nonzero(close)
            rows.append(row + at)
            lists.append(node)
            at += len(found)
        return np.concatenate(rows or [[]]).astype(int), np.concatenate(lists or [[]]).astype(int)


def fitted_ratio(graph: CentroidGraph, x: np.ndarray, k: int) -> float:
    """The smallest distance ratio whose lists hold ``RECALL`` of the ``k``
    nearest neighbours of sampled queries, found by brute force."""
    k, step = min(k, len(x) - 1), max(1, len(x) // FITTED_QUERIES)
    queries = np.arange(0, len(x), step)
    rows, lists = graph.lists_of(x)
    first = np.searchsorted(rows, np.arange(len(x)))
    own_lists = np.full((len(x), COPIES), len(graph.centroids))
    own_lists[rows, np.arange(len(rows)) - first[rows]] = lists
    needed = []
    for q in queries:
        likeness = x[:, :-1] @ x[q, :-1]
        likeness[q] = -np.inf
        near = np.argpartition(-likeness, k - 1)[:k]
        asked = np.append(x[q, :-1], 0)[None]
        far = np.append(_distances(asked, graph.centroids)[0], np.inf)
        needed += list(far[own_lists[near]].min(axis=1) / max(far.min(), 1e-12))
    return float(np.quantile(needed, RECALL)) * (1 + 1e-6) 


def _matrix(column: pa.Array) -> np.ndarray:
    if not len(column):
        return np.empty((0, 1))
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lifted(x: np.ndarray, norm: float) -> np.ndarray:
    """Add a coordinate that makes all vectors equally long, so that the nearest
    to a query (with 0 there) is the one of greatest inner product."""
    x = x.astype(np.float64)
    rest = np.sqrt(np.maximum(norm ** 2 - (x * x).sum(axis=1), 0))
    return np.concatenate([x, rest[:, None]], axis=1) / norm


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``same``, a digest of the vector, of rows
    with an id whose vector is neither zero nor holds nulls or non-finite numbers.
    Of different lengths, the most frequent one counts."""
    found = vectors.select(F.col(id_col).alias("id"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
    found = found.where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = found.groupBy(F.size("vector").alias("n")).count()
    usual = lengths.orderBy(F.desc("count"), "n").first()
    return (found.where(F.size("vector") == (usual["n"] if usual else 0))
            .withColumn("same", F.struct(F.xxhash64("vector").alias("a"),
                                         F.xxhash64(F.lit(1), "vector").alias("b"))))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, *,
                       id_col: str = "vec_id", vector_col: str = "embedding",
                       list_rows: int = LIST_ROWS) -> DataFrame:
    """For every row of ``queries`` the ``k`` rows of ``vectors`` with the
    greatest inner product among those found, never the row of its own id.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``, the inner product
    in double precision; equal scores go by id.  Null, zero and non-finite vectors
    and those of unusual length take no part, nor do rows without an id.  Rows
    that repeat an id with its vector count once.  Small tables have a single
    list, so their result is exact.
    """
    spark = vectors.sparkSession
    small_batches(spark)
    work = new_work_dir(spark, "neighbour-search")
    # Of equal vectors only the smallest k + 1 ids can be in a result.
    equal = Window.partitionBy("same", "vector").orderBy("id")
    usable = materialize(
        usable_vectors(vectors, id_col, vector_col).dropDuplicates(["id", "same"])
        .withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1).drop("nth"),
        f"{work}/vectors")
    total, norm, width = usable.agg(
        F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)),
        F.max(F.size("vector"))).first()
    asked = usable_vectors(queries, id_col, vector_col).where(F.size("vector") == (width or 0))
    asked = materialize(asked.select("id", "same", "vector"), f"{work}/queries")
    id_type = usable.schema["id"].dataType.simpleString()
    if not total:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, {id_col} {id_type}, "
                                         "score double")
    norm = float(np.sqrt(norm))

    wanted = min(SAMPLE_ROWS, SAMPLE_BYTES // (8 * width))
    sample = usable.where(F.pmod(F.xxhash64("id", "same"), F.lit(1 << 20))
                          <= (1 << 20) * wanted / total).select("vector").toArrow()["vector"]
    x = _lifted(_matrix(sample.combine_chunks()), norm)
    lists = max(1, min(MAX_LISTS, total // list_rows, len(x) // 8))
    graph = CentroidGraph(balanced_centroids(x, lists) if lists > 1 else x[:1])
    ratio = fitted_ratio(graph, x, k) if lists > 1 else 1.0
    shared = spark.sparkContext.broadcast(graph)

    def deal(batches: Iterator[pa.RecordBatch], query: bool) -> Iterator[pa.RecordBatch]:
        graph = shared.value
        for batch in batches:
            own = _matrix(batch["vector"])
            if query:
                own = np.concatenate([own / norm, np.zeros((len(own), 1))], axis=1)
                row, node, near = graph.lists_for(own, ratio)
                columns = {"near": pa.array(near)}
            else:
                row, node = graph.lists_of(_lifted(own, norm))
                columns = {}
            picked = batch.take(pa.array(row))
            columns |= {"list": pa.array(node.astype(np.int32)),
                        **dict(zip(batch.schema.names, picked.columns))}
            yield pa.RecordBatch.from_pydict(columns)

    entries = materialize(
        usable.select("id", "vector").mapInArrow(
            lambda b: deal(b, False), f"list int, id {id_type}, vector array<double>"),
        f"{work}/entries")
    blocks = F.broadcast(entries.groupBy("list").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")))
    packed = (entries.join(blocks, "list")
              .groupBy("list", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
              .agg(F.collect_list(F.struct("id", "vector")).alias("entries")))

    # Equal queries are searched for once.
    same_type = "same struct<a:bigint,b:bigint>"
    searched = asked.groupBy("same").agg(F.first("vector").alias("vector"))
    placed = materialize(searched.mapInArrow(
        lambda b: deal(b, True), f"near boolean, list int, {same_type}, vector array<double>"),
        f"{work}/placed")
    parts = F.broadcast(placed.groupBy("list").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("parts")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, entries in zip(batch["queries"], batch["entries"]):
                queries, entries = queries.values, entries.values
                ids = entries.field("id")
                # Sums in a fixed order, so equal pairs score alike in every block.
                scores = np.einsum("qd,vd->qv", _matrix(queries.field("vector")),
                                   _matrix(entries.field("vector")))
                least = queries.field("least").to_numpy(zero_copy_only=False)
                row, col = _best(scores, _places(ids), k + 1, least)
                yield pa.RecordBatch.from_arrays(
                    [queries.field("same").take(pa.array(row)), ids.take(pa.array(col)),
                     pa.array(scores[row, col])], ["same", "id", "score"])

    def scored(placed: DataFrame) -> DataFrame:
        asking = (placed.join(blocks, "list").join(parts, "list")
                  .groupBy("list", F.pmod("same.a", "parts").alias("part"), "blocks")
                  .agg(F.collect_list(F.struct("same", "vector", "least")).alias("queries"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        return (asking.join(packed, ["list", "block"]).select("queries", "entries")
                .mapInArrow(compare, f"{same_type}, id {id_type}, score double"))

    def best_of(scores: DataFrame) -> DataFrame:
        best = Window.partitionBy("same").orderBy(F.desc("score"), "id")
        return (scores.groupBy("same", "id").agg(F.max("score").alias("score"))
                .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1))

    least = F.lit(float("-inf"))
    near = materialize(best_of(scored(placed.where("near").withColumn("least", least))),
                       f"{work}/near")
    # With k + 1 results, the last of them is what others have to reach.
    full = near.where(F.col("nth") == k + 1).select("same", F.col("score").alias("least"))
    others = placed.where("not near").join(full, "same", "left").withColumn(
        "least", F.coalesce("least", least))
    found = (best_of(near.drop("nth").unionByName(scored(others)))
             .groupBy("same").agg(F.sort_array(F.collect_list(F.struct("nth", "id", "score")))
                                  .alias("found")))
    hits = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("id").alias("query_id"), "same").distinct().join(found, "same")
            .select("query_id", F.posexplode(hits).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias(id_col),
                    F.col("hit.score").alias("score")))


def _best(scores: np.ndarray, places: np.ndarray, k: int,
          least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``k`` highest scores of every row that reach its
    ``least``, ties by place."""
    k = min(k, scores.shape[1])
    enough = np.maximum(np.partition(scores, -k, axis=1)[:, -k], least)
    row, col = np.nonzero(scores >= enough[:, None])
    order = np.lexsort((places[col], -scores[row, col], row))
    row, col = row[order], col[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], col[kept]


def _places(ids: pa.Array) -> np.ndarray:
    """The place of every id in their order."""
    order = np.asarray(pc.sort_indices(ids))
    places = np.empty(len(order), np.int64)
    places[order] = np.arange(len(order))
    return places


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
