"""Exact top-k search by inner product over a bit-sliced index.

The index stores, for a block of vectors, one bitmap per bit of every
component.  A query adds up the slices of all components with bitmap
arithmetic, which yields the slices of all scores at once.  The best rows are
then picked from the most significant slice down; rows that tie at the boundary
are resolved by their ids.  Every score is exact.

Blocks of vectors and blocks of queries are spread over the cluster; each pair
of blocks contributes at most k rows per query.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.words import small_batches
from lakeload.session import materialize, new_work_dir, read_table

#: Vectors in a block of the index and queries in a block of queries.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 64
SCALE = 1024
TOP = 10


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """floor(scale * x) of every component, or null where one is null or not
    finite; an empty vector is null, too.  It is an error if one of the others
    does not fit 64 bits."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    usable = (F.size(wide) > 0) & F.forall(
        wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.when(
        F.abs(x * scale) < float(1 << 63), F.floor(x * scale).cast("bigint")).otherwise(
            F.raise_error(F.concat(F.lit("vector component too large for 64-bit scores: "),
                                   x.cast("string"))).cast("bigint"))))


def _bitmap(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into 64-bit words."""
    wide = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64) * 64), dtype=bool)
    wide[..., :bits.shape[-1]] = bits
    return np.packbits(wide, axis=-1, bitorder="little").view(np.uint64)


class SlicedIndex:
    """Bitmaps of every bit of every component, of integer rows by ascending id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray) -> None:
        self.ids = ids
        self.least = rows.min(axis=0)
        # Differences of 64-bit numbers fit 64 bits without a sign.
        above = (rows.astype(np.uint64) - self.least.astype(np.uint64)).T
        self.bits = max(1, int(above.max()).bit_length())
        self.slices = np.stack([_bitmap((above >> b & 1).astype(bool)) for b in range(self.bits)], 1)
        self.all = _bitmap(np.ones(len(ids), dtype=bool))

    def score_slices(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """The scores' slices, least significant first, and what to add to them.
        A negative factor counts the complement of its component upwards."""
        size = np.abs(query).astype(np.uint64)
        full = (1 << self.bits) - 1
        total: list[np.ndarray] = []
        for bit in reversed(range(int(size.max(initial=0)).bit_length())):
            if total:
                total.insert(0, np.zeros_like(self.all))
            for d in np.flatnonzero(size >> bit & 1):
                own = self.slices[d] if query[d] > 0 else ~self.slices[d]
                carry = None
                for k in range(max(len(own), len(total))):
                    if k == len(total):
                        total.append(np.zeros_like(self.all))
                    elif k >= len(own) and carry is None:
                        break
                    a = total[k]
                    if k < len(own):
                        b = own[k]
                        half = a ^ b
                        total[k] = half if carry is None else half ^ carry
                        carry = a & b if carry is None else (a & b) | (half & carry)
                    else:
                        total[k], carry = a ^ carry, a & carry
                        if not carry.any():
                            carry = None
                if carry is not None and carry.any():
                    total.append(carry)
        # Python's integers, as these sums can be wider than the scores.
        least = sum(map(operator.mul, query.tolist(), self.least.tolist()))
        least -= full * sum(size[query < 0].tolist())
        return total, least

    def top(self, query: np.ndarray, k: int, without: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than ``without``."""
        slices, least = self.score_slices(query)
        tied = self.all & ~_bitmap(self.ids == without)
        sure = np.zeros_like(tied)
        for bits in reversed(slices):
            upper = tied & bits
            n = int(np.bitwise_count(sure | upper).sum())
            if n > k:
                tied = upper
            else:
                sure, tied = sure | upper, tied & ~bits
                if n == k:
                    tied = np.zeros_like(tied)
                    break
        better = np.flatnonzero(np.unpackbits(sure.view(np.uint8), bitorder="little"))
        equal = np.flatnonzero(np.unpackbits(tied.view(np.uint8), bitorder="little"))
        best = np.concatenate([better, equal[:k - len(better)]])
        scores = [least] * len(best)
        for bit, bits in enumerate(slices):
            own = bits[best >> 6] >> (best & 63).astype(np.uint64) & np.uint64(1)
            scores = [score + (one << bit) for score, one in zip(scores, own.tolist())]
        if any(not -1 << 63 <= score < 1 << 63 for score in scores):
            raise OverflowError(f"scores of query {without} do not fit 64 bits")
        return self.ids[best], np.array(scores, dtype=np.int64)


def top_by_product(vectors: DataFrame, queries: DataFrame, k: int = TOP, *,
                   block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product per query.

    Both tables have ``id`` (bigint) and ``vector`` (array of bigint); rows with
    a null in either take no part, nor do vectors of another length than the
    query.  A row never finds its own id.  Ties go to the smaller id.  Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``.
    """
    small_batches(vectors.sparkSession)

    def blocked(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        kept = materialize(rows.where("id is not null and vector is not null")
                           .select("id", "vector", F.size("vector").alias("length")),
                           new_work_dir(rows.sparkSession, f"search-{name}"))
        blocks = max(1, -(-kept.count() // size))
        return (kept.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                .groupBy("length", "block")
                .agg(F.sort_array(F.collect_list(F.struct("id", "vector"))).alias(name))), blocks

    index, _ = blocked(vectors, block_rows, "rows")
    asked, parts = blocked(queries, block_queries, "queries")

    def table(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        ids = block.values.field("id").to_numpy()
        flat = block.values.field("vector").flatten().to_numpy()
        return ids, flat.reshape(len(ids), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, wanted in zip(batch["rows"], batch["queries"]):
                block = SlicedIndex(*table(rows))
                for query_id, query in zip(*table(wanted)):
                    ids, scores = block.top(query, k, query_id)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), query_id)), pa.array(ids), pa.array(scores)],
                        ["query_id", "id", "score"])

    # Every block of vectors goes to each block of queries, wherever that lies.
    found = (index.select("length", "rows", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
                          .alias("block"))
             .join(asked, ["length", "block"]).select("rows", "queries")
             .mapInArrow(search, "query_id bigint, id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best matches of every 100th embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("bigint").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return top_by_product(vectors, vectors.where("id % 100 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
