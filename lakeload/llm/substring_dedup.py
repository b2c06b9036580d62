"""Repeated passages, found with content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk ends where the hash
is lower than at all bytes nearby.  The cuts follow the content alone, so a
passage that was copied into another text is cut the same way there, whatever
stands around it.  Chunks are compared by digest; the first occurrence of each stays.  Every
unbroken run of repeated chunks then grows, character by character, as far as
the text around it agrees with the text around its first occurrence.  Only what
is long enough after that counts as a passage, which leaves everyday phrases
alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lakeload.llm.words import small_batches
from lakeload.session import materialize, new_work_dir, read_table

#: Least and greatest bytes of a chunk; a cut is due about every 2 * LEAST bytes.
LEAST, MOST = 24, 256
#: Least characters of a repeated passage that is removed.
PASSAGE_CHARS = 80
#: Characters compared at first beyond the ends of a run: as far as the next chunk
#: and the bytes that decide on its ends.  Only where chunks were cut for their
#: length can more agree.
REACH = MOST + 2 * LEAST
#: Fewer places than this are sent to the texts instead of the other way round.
_FEW = 10_000
#: Bytes that the rolling hash looks back on.
_WINDOW = 16

_GEAR = np.random.Generator(np.random.PCG64(424242)).integers(0, 1 << 16, 256, dtype=np.uint16)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash (shift left, add the byte's random number) at every
    byte.  Sums over 1, 2, 4, 8 and 16 bytes build on each other."""
    h = _GEAR[data]
    reach = 1
    while reach < _WINDOW:
        h[reach:] += h[:-reach] << np.uint16(reach)
        reach *= 2
    return h


def _due(hashes: np.ndarray) -> np.ndarray:
    """Where a hash is less than the LEAST - 1 before it and no more than as many
    after it."""
    near = LEAST - 1
    wide = np.full(len(hashes) + 2 * near, 0xFFFF, dtype=np.uint16)
    wide[near:-near] = hashes
    least, width = wide, 1
    while 2 * width <= near:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(wide) - near + 1], least[near - width:])
    return np.flatnonzero((hashes < least[:len(hashes)]) & (hashes <= least[near + 1:]))


def chunk_ends(raw: bytes) -> list[int]:
    """The ends of the chunks of one UTF-8 text, never inside a character."""
    if not raw:
        return []
    data = np.frombuffer(raw, np.uint8)
    whole = np.append((data[1:] & 0xC0) != 0x80, True)
    due = _due(np.where(whole, gear_hashes(data), np.uint16(0xFFFF))) + 1
    ends, at = [], 0
    for end in [*due.tolist(), len(raw)]:
        while end - at > MOST:
            at += MOST
            while not whole[at - 1]:
                at -= 1
            ends.append(at)
        if end > at:
            ends.append(end)
            at = end
    return ends


def text_chunks(texts: DataFrame) -> DataFrame:
    """(``id``, ``version``, ``start``, ``end``, ``digest``) of every chunk of
    ``texts`` (``id``, ``version``, ``text``), in characters."""
    small_batches(texts.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends, digests = [], [], [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                raw = (text or "").encode("utf-8", "surrogatepass")
                at = seen = 0
                for end in chunk_ends(raw):
                    piece = raw[at:end]
                    width = len(piece.decode("utf-8", "surrogatepass"))
                    rows.append(row)
                    starts.append(seen)
                    ends.append(seen + width)
                    digests.append(hashlib.blake2b(piece, digest_size=8).digest())
                    at, seen = end, seen + width
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(at), batch["version"].take(at), pa.array(starts, pa.int32()),
                 pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(digests), np.int64))],
                ["id", "version", "start", "end", "digest"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, version int, start int, end int, digest bigint")


def _version(text_col: str):
    """Tells texts apart that share an id."""
    return F.hash(F.coalesce(F.col(text_col), F.lit("")))


def _runs(chunks: DataFrame) -> DataFrame:
    """Unbroken runs of chunks that stand earlier, too: ``doc`` (id and version),
    ``start``, ``end``, the first occurrences ``head`` and ``tail`` of the first
    and the last chunk, and ``sources``."""
    place = F.struct("id", "version", "start")
    repeated = (chunks.groupBy("digest").agg(F.min(place).alias("first"),
                                             F.max(place).alias("last"))
                .where("first != last").select("digest", "first"))
    later = chunks.join(repeated, "digest").where(place != F.col("first"))
    reading = Window.partitionBy("id", "version").orderBy("start")
    first = F.struct(F.struct("first.id", "first.version").alias("doc"),
                     F.col("first.start").alias("start"),
                     (F.col("first.start") + F.col("end") - F.col("start")).alias("end"))
    return (later.select("id", "version", "start", "end", "first").distinct()
            .withColumn("new", (F.coalesce(F.lag("end").over(reading), F.lit(-1))
                                != F.col("start")).cast("int"))
            .withColumn("run", F.sum("new").over(reading))
            .groupBy("id", "version", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.min_by(first, "start").alias("head"), F.max_by(first, "start").alias("tail"),
                 F.collect_set("first.id").alias("sources"))
            .select(F.struct("id", "version").alias("doc"), "start", "end", "head", "tail",
                    "sources"))


@F.pandas_udf(IntegerType())
def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    """With how many equal characters two texts begin."""
    def length(x: str, y: str) -> int:
        least, most = 0, min(len(x), len(y))
        while least < most:
            middle = (least + most + 1) // 2
            if x[least:middle] == y[least:middle]:
                least = middle
            else:
                most = middle - 1
        return least

    return pd.Series([length(x, y) for x, y in zip(a, b)], dtype="int32")


def _agreement(sides: DataFrame, texts: DataFrame, work: str) -> DataFrame:
    """``sides`` with ``common``, how many characters agree before (``left``) or
    after the places ``own`` and ``source``."""
    reach, found = REACH, []
    while True:
        places = sides.select("left", F.explode(F.array("own", "source")).alias("place")).select(
            "left", "place.doc", "place.at").distinct()
        if found:
            places = F.broadcast(places) if sides.count() < _FEW else places
        begin = F.greatest(F.col("at") - reach, F.lit(0))
        near = materialize(
            texts.join(places, "doc").select("doc", "left", "at", F.when(
                F.col("left"), F.reverse(F.substring("text", begin + 1, F.col("at") - begin)))
                .otherwise(F.substring("text", F.col("at") + 1, F.lit(reach))).alias("near"))
            .groupBy("doc", "left", "at").agg(F.first("near").alias("near")),
            f"{work}/near-{reach}")
        place = F.struct("doc", "at")
        compared = (sides.join(near.select("left", place.alias("own"), F.col("near").alias("a")),
                               ["left", "own"])
                    .join(near.select("left", place.alias("source"), F.col("near").alias("b")),
                          ["left", "source"])
                    .withColumn("common", _common("a", "b")).drop("a", "b"))
        compared = materialize(compared, f"{work}/compared-{reach}")
        found.append(compared.where(F.col("common") < reach))
        sides = compared.where(F.col("common") == reach).drop("common")
        if sides.isEmpty():
            return reduce(DataFrame.unionByName, found)
        reach *= 16


def _grown(runs: DataFrame, texts: DataFrame, work: str) -> DataFrame:
    """Move the ends of the runs to where the texts begin to differ.  Within one
    text a run never grows into its own first occurrence."""
    def side(left: bool, at: str, source: str, source_at: str):
        return F.struct(F.lit(left).alias("left"),
                        F.struct("doc", F.col(at).alias("at")).alias("own"),
                        F.struct(F.col(f"{source}.doc").alias("doc"),
                                 F.col(f"{source}.{source_at}").alias("at")).alias("source"))

    runs = materialize(runs, f"{work}/runs")
    sides = runs.select("doc", "start", F.inline(F.array(
        side(True, "start", "head", "start"), side(False, "end", "tail", "end")))).where(
            "not left or own.at > 0 and source.at > 0")
    common = _agreement(sides, texts, work).groupBy("doc", "start").agg(
        F.coalesce(F.max(F.when(F.col("left"), F.col("common"))), F.lit(0)).alias("before"),
        F.max(F.when(~F.col("left"), F.col("common"))).alias("after"))
    after = F.when(F.col("tail.doc") == F.col("doc"), F.least(
        "after", F.col("start") - F.col("tail.end"))).otherwise(F.col("after"))
    taken = F.greatest(F.when(F.col("head.doc") == F.col("doc"), F.col("head.end")),
                       F.when(F.col("tail.doc") == F.col("doc"), F.col("tail.end") + F.col("after")),
                       F.lit(0))
    return (runs.join(common, ["doc", "start"]).withColumn("after", after)
            .withColumn("before", F.least("before", F.col("start") - taken))
            .select("doc", (F.col("start") - F.col("before")).alias("start"),
                    (F.col("end") + F.col("after")).alias("end"), "sources"))


def repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      passage_chars: int = PASSAGE_CHARS) -> DataFrame:
    """Passages that stand earlier, too: in a smaller id or before in the text.

    Returns ``id``, ``version`` (a hash of the text), ``start`` and ``end`` in
    characters, and ``sources``, the ids that hold the first occurrences.  Rows
    equal in id and text count as one.  A null id comes before all others.
    """
    work = new_work_dir(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(id_col).alias("id"), _version(text_col).alias("version"),
                        F.col(text_col).alias("text"))
    chunks = materialize(text_chunks(texts), f"{work}/chunks")
    grown = _grown(_runs(chunks), texts.select(F.struct("id", "version").alias("doc"), "text"),
                   work)
    reading = Window.partitionBy("doc").orderBy("start", "end")
    so_far = F.max("end").over(reading.rowsBetween(Window.unboundedPreceding, -1))
    return (grown.withColumn("new", F.coalesce(so_far < F.col("start"), F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("new").over(
                reading.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.array_distinct(F.flatten(F.collect_list("sources"))).alias("sources"))
            .where(F.col("end") - F.col("start") >= passage_chars)
            .select("doc.id", "doc.version", "start", "end", "sources"))


def remove_repeated_passages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                             passage_chars: int = PASSAGE_CHARS,
                             report: str | None = None) -> DataFrame:
    """Cut repeated passages out of the texts; the first occurrence stays.

    All rows and columns are kept.  A text that is repeated as a whole becomes
    empty; null and empty texts stay as they are.  ``report`` names a further
    column for the list of removed (``start``, ``end``, ``sources``).
    """
    spans = (repeated_passages(docs, id_col=id_col, text_col=text_col,
                               passage_chars=passage_chars)
             .groupBy(F.col("id").alias("__id"), F.col("version").alias("__version"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "end", "sources")))
                  .alias("__removed")))

    @F.pandas_udf("string")
    def without(texts, removed):
        kept = []
        for text, spans in zip(texts, removed):
            if text is not None and spans is not None:
                edges = [0, *(at for s in spans for at in (s["start"], s["end"])), len(text)]
                text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            kept.append(text)
        return texts.__class__(kept, dtype=object)

    joined = docs.join(spans, docs[id_col].eqNullSafe(spans["__id"])
                       & (_version(text_col) == spans["__version"]), "left")
    text = F.when(F.col("__removed").isNull(), F.col(text_col)).otherwise(
        without(F.col(text_col), F.transform("__removed", lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end")))))
    columns = [text.alias(c) if c == text_col else docs[c] for c in docs.columns]
    return joined.select(*columns, *([F.col("__removed").alias(report)] if report else []))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that stand in an earlier one, and what
    was removed from where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, report="removed")
