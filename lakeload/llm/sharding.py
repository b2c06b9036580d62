"""Even shards by histogram sort: splitters from exact counts, then one exchange.

Every document gets a sort key: 31 bits of its text's hash, then 32 bits of its
id's hash.  Equal texts are therefore neighbours, yet a text that a third of
all rows share can still be split between shards.  The bytes and rows below
candidate key boundaries are counted exactly over all rows; around each wanted
splitter the next round counts ever finer boundaries, until the splitter is
within tolerance.  Only then do rows move, once, to their final places.

Only histograms reach the Spark driver: 65,536 rows at first, then at most 256
per splitter and round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.session import materialize, new_work_dir, read_table

SHARDS = 40
#: Bytes counted per document besides its text.
ROW_BYTES = 16
#: Distance of a splitter from its target, as a part of a shard's bytes.
TOLERANCE = 0.001
#: Rows numbered by one task; larger shards are made of several pieces.
PIECE_ROWS = 2_000_000

_KEY_BITS = 63
_FIRST_BITS = 16
_NEXT_BITS = 8


def _histogram(keys: DataFrame, shift: int) -> list[tuple[int, int, int]]:
    """(first key, bytes, rows) of every occupied range of 2**shift keys."""
    counted = keys.groupBy(F.shiftright("key", shift).alias("range")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    return sorted((r["range"] << shift, r["size"], r["n"]) for r in counted.collect())


def find_splitters(keys: DataFrame, pieces_for: int, tolerance: float = TOLERANCE,
                   piece_rows: int = PIECE_ROWS) -> tuple[list[int], list[int], int]:
    """Splitter keys, the rows below each, and the number of pieces per shard.

    ``keys`` has ``key`` (0 to 2**63 - 1) and ``size``.  Piece i holds the keys
    from splitter i - 1 up to, but without, splitter i.
    """
    shift = _KEY_BITS - _FIRST_BITS
    ranges = _histogram(keys, shift)
    total, rows = sum(r[1] for r in ranges), sum(r[2] for r in ranges)
    per_shard = max(1, -(-rows // (pieces_for * piece_rows)))
    pieces = pieces_for * per_shard
    allowed = tolerance * total / pieces_for
    targets = [total * i / pieces for i in range(1, pieces)]
    found: dict[int, tuple[int, int]] = {}  # target -> (key, rows below)
    below: dict[int, tuple[int, int]] = {0: (0, 0)}  # parent range -> bytes, rows below it
    waiting = {0: list(range(len(targets)))}
    parent_shift = _KEY_BITS
    while waiting:
        inside: dict[int, list[tuple[int, int, int]]] = {}
        for r in ranges:
            inside.setdefault(r[0] >> parent_shift, []).append(r)
        finer: dict[int, list[int]] = {}
        finer_below: dict[int, tuple[int, int]] = {}
        for parent, wanted in waiting.items():
            size_below, rows_below = below[parent]
            left = list(wanted)
            for first, size, n in inside.get(parent, []):
                while left and targets[left[0]] <= size_below + size:
                    target = left.pop(0)
                    before = targets[target] - size_below
                    after = size - before
                    if min(before, after) <= allowed or n == 1 or shift == 0:
                        found[target] = ((first, rows_below) if before <= after
                                         else (first + (1 << shift), rows_below + n))
                    else:
                        finer.setdefault(first >> shift, []).append(target)
                        finer_below[first >> shift] = (size_below, rows_below)
                size_below, rows_below = size_below + size, rows_below + n
            for target in left:
                found[target] = (1 << _KEY_BITS, rows_below)
        waiting, below = finer, finer_below
        if waiting:
            parent_shift, shift = shift, max(0, shift - _NEXT_BITS)
            near = F.shiftright("key", parent_shift).isin(list(waiting))
            ranges = _histogram(keys.where(near), shift)
    last = (1 << _KEY_BITS) - 1
    splitters = [found[i] for i in range(len(targets))]
    return [min(k, last) for k, _ in splitters], [n for _, n in splitters], per_shard


def _at_or_below(values: list[int], key: Column) -> Column:
    """How many of the ascending ``values`` are at most ``key``, by binary search."""
    if not values:
        return F.lit(0)
    table = F.lit(values).cast("array<bigint>")
    steps = [1 << b for b in reversed(range(len(values).bit_length()))]
    return F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= key, at + step).otherwise(at))


def even_shards(docs: DataFrame, shards: int = SHARDS, *, id_col: str = "doc_id",
                text_col: str = "text", tolerance: float = TOLERANCE,
                piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Put every row into one of ``shards`` shards with nearly equal bytes.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).  A null
    text counts as empty; a null id is a value like any other; repeated rows
    each take a place; an empty table gives no rows.  Other columns are not
    read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    high = F.xxhash64(text).bitwiseAND(F.lit((1 << 31) - 1))
    low = F.xxhash64(F.col(id_col).cast("string"), F.lit("id")).bitwiseAND(F.lit((1 << 32) - 1))
    keys = materialize(
        docs.select(F.col(id_col).alias("id"),
                    (F.octet_length(text) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
                    F.crc32(text.cast("binary")).alias("crc"),
                    F.shiftleft(high, 32).bitwiseOR(low).alias("key")),
        new_work_dir(docs.sparkSession, "shard-keys"))
    splitters, rows_below, per_shard = find_splitters(keys, shards, tolerance, piece_rows)
    starts = [0, *rows_below]
    skipped = [n - starts[i - i % per_shard] for i, n in enumerate(starts)]
    order = Window.partitionBy("piece").orderBy("key", "id", "size", "crc")
    placed = keys.withColumn("piece", _at_or_below(splitters, F.col("key")))
    return placed.select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"),
        F.floor(F.col("piece") / per_shard).cast("int").alias("shard"),
        (F.get(F.lit(skipped).cast("array<bigint>"), F.col("piece"))
         + F.row_number().over(order) - 1).cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = even_shards(read_table(spark, tables_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
