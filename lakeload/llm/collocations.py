"""Phrase collocations: words that stand together more often than chance.

Every run of words gets a fingerprint from prefix polynomials in numpy, and only
fingerprints are shuffled and counted, each with one text that holds the run.
A second, independent hash shows whether different phrases share a fingerprint;
those are counted again by their words.  Only frequent phrases are read out of
the texts.

Counting goes from short phrases to long ones: a phrase is at most as frequent
as its parts, so runs with a rare part are left out.  What is frequent is looked
up in a table of bits of bounded size, which may let rare ones pass but never
stops a frequent one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.words import mix, small_batches
from lakeload.session import materialize, new_work_dir, read_table

#: Longest phrase in words, and the least number of occurrences.
LONGEST, LEAST = 3, 10
#: A phrase goes if a longer one has this share of its occurrences, in percent.
INSIDE = 50
#: Phrases returned for each language.
TOP = 2000
#: Language of texts that name none.
UNKNOWN = "und"
#: Bytes hashed at once, between words.
BLOCK_BYTES = 1 << 20
#: Least and greatest size of a table of bits, as a power of 2.
LEAST_BITS, MOST_BITS = 20, 27
#: Bits of the hash that points to a text.
TEXT_BITS = 40

_ENDS = np.zeros(256, dtype=bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _ENDS.copy()
_APART[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_draw = np.random.Generator(np.random.PCG64(13))
_BYTES = _draw.integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BYTES_32 = _draw.integers(1, 1 << 31, 256, dtype=np.uint32)[_LOWER]


class _Powers:
    """Powers of an odd base and of its inverse, as many as were needed yet."""

    def __init__(self, base: int, kind: type) -> None:
        self.base, self.kind, self.bits = base, kind, 8 * np.dtype(kind).itemsize
        self.up = self.down = np.ones(1, kind)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            factors = np.empty((2, 1 << n.bit_length()), self.kind)
            factors[0], factors[1] = self.base, pow(self.base, -1, 1 << self.bits)
            factors[:, 0] = 1
            self.up, self.down = np.cumprod(factors, axis=1, dtype=self.kind)
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(0x9E3779B97F4A7C15, np.uint64)
_BYTE_POWERS_32 = _Powers(0x9E3779B1, np.uint32)
_WORD_POWERS = _Powers(0xD6E8FEB86659FD93, np.uint64)
_WORD_POWERS_32 = _Powers(0x85EBCA6B, np.uint32)


def _sums(values: np.ndarray, powers: _Powers) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of the polynomial of ``values``, and what shifts a part of it
    back to its start."""
    up, down = powers.first(len(values) + 1)
    total = np.zeros(len(values) + 1, powers.kind)
    np.cumsum(values * up[:-1], out=total[1:], dtype=powers.kind)
    return total, down


class Words(NamedTuple):
    """The words of a block of texts in order."""

    start: np.ndarray
    end: np.ndarray
    #: Number of the piece of text that a word stands in.
    piece: np.ndarray
    #: Two independent hashes of the word.
    word: np.ndarray
    check: np.ndarray
    #: Hash of the language.
    lang: np.ndarray


def _words(data: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, np.int8)
    np.logical_not(_APART[data], out=inside[1:-1].view(bool))
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    total, down = _sums(_BYTES[data], _BYTE_POWERS)
    word = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    total, down = _sums(_BYTES_32[data], _BYTE_POWERS_32)
    check = (total[end] - total[start]) * down[start]
    return Words(start, end, np.cumsum(_ENDS[data], dtype=np.int64)[start], word,
                 check ^ (check >> np.uint32(15)), np.zeros(len(start), np.uint64))


def _blocks(text: bytes, longest: int) -> Iterator[tuple[int, bytes]]:
    """Parts of a text cut between words.  Each starts with the last few words of
    the one before, so that every run of words is whole in one of them; the
    number says how many of its words the earlier part had."""
    at = again = end = 0
    while at < len(text):
        end += BLOCK_BYTES
        while end < len(text) and not _APART[text[end]]:
            end += 1
        yield again, text[at:end]
        if end >= len(text):
            return
        part = _words(np.frombuffer(text, np.uint8, end - at, at))
        again = min(longest - 1, len(part.start))
        at = at + int(part.start[-again]) if again else end


def located_words(batch: pa.RecordBatch, longest: int
                  ) -> Iterator[tuple[Words, np.ndarray, np.ndarray, bytes]]:
    """Words of the texts in a batch (``text``, ``lang_hash``), a bounded block at
    a time, with the row of every word, whether an earlier block had it, and the
    bytes that they stand in."""
    langs = batch["lang_hash"].to_numpy(zero_copy_only=False).view(np.uint64)
    parts: list[tuple[int, int, bytes]] = []
    size = 0

    def found() -> tuple[Words, np.ndarray, np.ndarray, bytes]:
        data = b"\n".join(part for _, _, part in parts)
        words = _words(np.frombuffer(data, np.uint8))
        ends = np.cumsum([len(part) + 1 for _, _, part in parts])
        part = np.searchsorted(ends, words.start, side="right")
        nth = np.arange(len(part)) - np.searchsorted(part, part)
        row = np.array([row for row, _, _ in parts])[part]
        again = nth < np.array([n for _, n, _ in parts])[part]
        return words._replace(lang=mix(langs[row])), row, again, data

    for row, text in enumerate(batch["text"].to_pylist()):
        for again, part in _blocks((text or "").encode(), longest):
            parts.append((row, again, part))
            size += len(part)
            if size >= BLOCK_BYTES:
                yield found()
                parts, size = [], 0
    if parts:
        yield found()


def fingerprints(words: Words, n: int, bits: int = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints and checks of all runs of ``n`` words, by their first word, and
    whether the run stays inside one piece of text.  A run of no words stands
    for all words of the language."""
    count = max(len(words.start) - max(n, 1) + 1, 0)
    total, down = _sums(words.word, _WORD_POWERS)
    run = (total[n:n + count] - total[:count]) * down[:count]
    total, down = _sums(words.check, _WORD_POWERS_32)
    check = (total[n:n + count] - total[:count]) * down[:count]
    check ^= words.lang[:count].astype(np.uint32)
    whole = words.piece[max(n, 1) - 1:][:count] == words.piece[:count]
    run = mix((run ^ words.lang[:count]) + np.uint64(n))
    return run >> np.uint64(64 - bits) << np.uint64(64 - bits), check, whole


class BitTable(NamedTuple):
    """Marks hashes by their leading bits; may hold others that start alike."""

    table: bytes
    shift: int

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(self.shift)
        bits = np.frombuffer(self.table, np.uint8)
        return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bit_table(hashes: DataFrame, column: str, width: int = 64) -> BitTable:
    """Mark the hashes of ``width`` bits in a stored table, with 16 bits or more
    for each unless the table would get too large."""
    size = min(MOST_BITS, max(LEAST_BITS, hashes.count().bit_length() + 4))
    at = F.shiftrightunsigned(column, width - size) + 1
    rows = (hashes.select(at.alias("at"))
            .groupBy((F.bitmap_bucket_number("at") - 1).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect())
    table = bytearray(1 << (size - 3))
    for row in rows:
        start = row["part"] * len(row["bits"])
        table[start:start + len(row["bits"])] = row["bits"]
    return BitTable(bytes(table), width - size)


def _hashed_texts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    lang = F.coalesce(F.col(lang_col), F.lit(UNKNOWN))
    return docs.select(
        F.col(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("lang_hash"),
        F.shiftrightunsigned(F.xxhash64(lang, F.col(text_col)), 64 - TEXT_BITS).alias("owner"))


def frequent_runs(texts: DataFrame, n: int, least: int, frequent: BitTable | None,
                  bits: int = 64) -> DataFrame:
    """Fingerprints (``run``) that occur ``least`` times or more, with their
    number ``n``, the least and greatest check, and the ``owner``, the text of
    smallest hash that holds one.  ``frequent`` marks runs one word shorter."""
    known = None if frequent is None else texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch["owner"].to_numpy(zero_copy_only=False)
            for words, row, again, _ in located_words(batch, max(n, 1)):
                run, check, whole = fingerprints(words, n, bits)
                if n:
                    # A run is new if its last word is.
                    whole &= ~again[n - 1:][:len(whole)]
                if known is not None:
                    part = known.value.may_hold(fingerprints(words, n - 1, bits)[0])
                    whole &= part[:-1][:len(whole)] & part[1:][:len(whole)]
                at = np.flatnonzero(whole)
                at = at[np.argsort(run[at])]
                run, check, owner = run[at], check[at].view(np.int32), owners[row[at]]
                first = np.flatnonzero(np.append(True, run[1:] != run[:-1])[:len(run)])
                if len(first):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(run[first].view(np.int64)),
                         pa.array(np.diff(np.append(first, len(run)))),
                         pa.array(np.minimum.reduceat(check, first)),
                         pa.array(np.maximum.reduceat(check, first)),
                         pa.array(np.minimum.reduceat(owner, first))],
                        ["run", "n", "low", "high", "owner"])

    return (texts.select("text", "lang_hash", "owner")
            .mapInArrow(count, "run bigint, n bigint, low int, high int, owner bigint")
            .groupBy("run").agg(F.sum("n").alias("n"), F.min("low").alias("low"),
                                F.max("high").alias("high"), F.min("owner").alias("owner"))
            .where(F.col("n") >= least).withColumn("size", F.lit(n)))


def _spelled(words: Words, data: bytes, at: int, n: int) -> str:
    found = zip(words.start[at:at + n].tolist(), words.end[at:at + n].tolist())
    return b" ".join(data[a:b].translate(_LOWER.tobytes()) for a, b in found).decode()


def _read_phrases(texts: DataFrame, runs: DataFrame, longest: int, bits: int) -> DataFrame:
    """The words of every run, read from its owner: ``size``, ``lang``,
    ``phrase`` and ``n``.  ``runs`` must be stored."""
    owners = texts.sparkSession.sparkContext.broadcast(bit_table(runs, "owner", TEXT_BITS))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts that may own a run, each once per batch."""
        for batch in batches:
            owner = batch["owner"].to_numpy(zero_copy_only=False)
            first = np.unique(owner, return_index=True)[1]
            yield batch.take(pa.array(first[owners.value.may_hold(owner[first].view(np.uint64))]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            wanted = [np.sort(w.values.to_numpy().view(np.uint64)) for w in batch["runs"]]
            for words, row, _, data in located_words(batch, longest):
                out = []
                edge = np.flatnonzero(np.append(True, row[1:] != row[:-1])[:len(row)])
                for n in range(longest + 1):
                    run, check, whole = fingerprints(words, n, bits)
                    for a, b in zip(edge, [*edge[1:], len(row)]):
                        own = run[a:b]
                        mine = wanted[row[a]]
                        near = np.minimum(np.searchsorted(mine, own), len(mine) - 1)
                        at = np.flatnonzero((mine[near] == own) & whole[a:b])
                        # Rare runs were not counted and may share a fingerprint here.
                        both = mix(own[at]) ^ check[a:b][at].astype(np.uint64)
                        at = a + at[np.unique(both, return_index=True)[1]]
                        out += [(run[k], check[k], n, langs[row[a]], _spelled(words, data, k, n))
                                for k in at.tolist()]
                run, check, size, lang, phrase = zip(*out) if out else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(run, np.uint64).view(np.int64)),
                     pa.array(np.array(check, np.uint32).view(np.int32)),
                     pa.array(size, pa.int32()), pa.array(lang, pa.string()),
                     pa.array(phrase, pa.string())], ["run", "low", "size", "lang", "phrase"])

    names = ["text", "lang", "lang_hash", "owner"]
    picked = texts.select(*names).mapInArrow(pick, texts.select(*names).schema)
    by_owner = runs.groupBy("owner").agg(F.collect_list("run").alias("runs"))
    spelled = picked.join(by_owner, "owner").select("text", "lang", "lang_hash", "runs").mapInArrow(
        read, "run bigint, low int, size int, lang string, phrase string").distinct()
    return runs.join(spelled, ["run", "size", "low"]).select("size", "lang", "phrase", "n")


def _recounted_phrases(texts: DataFrame, runs: DataFrame, longest: int, least: int,
                       bits: int) -> DataFrame:
    """Count by their words all phrases whose fingerprint is one of ``runs``."""
    marked = texts.sparkSession.sparkContext.broadcast(bit_table(runs, "run"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for words, row, again, data in located_words(batch, longest):
                out: Counter = Counter()
                for n in range(longest + 1):
                    run, _, whole = fingerprints(words, n, bits)
                    whole &= ~again[max(n, 1) - 1:][:len(whole)] & marked.value.may_hold(run)
                    out.update((int(run[k].view(np.int64)), n, langs[row[k]],
                                _spelled(words, data, k, n)) for k in np.flatnonzero(whole))
                run, size, lang, phrase = zip(*out) if out else [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run, pa.int64()), pa.array(size, pa.int32()),
                     pa.array(lang, pa.string()), pa.array(phrase, pa.string()),
                     pa.array(out.values(), pa.int64())], ["run", "size", "lang", "phrase", "n"])

    return (texts.select("text", "lang", "lang_hash")
            .mapInArrow(spell, "run bigint, size int, lang string, phrase string, n bigint")
            .groupBy("run", "size", "lang", "phrase").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).join(runs.select("run", "size"), ["run", "size"],
                                                "left_semi")
            .select("size", "lang", "phrase", "n"))


def frequent_phrases(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
                     longest: int = LONGEST, least: int = LEAST, bits: int = 64) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in a
    language: ``size`` in words, ``lang``, ``phrase`` and ``n``.  The row of size 0
    counts all words of its language.  ``bits`` shortens the fingerprints."""
    spark = docs.sparkSession
    small_batches(spark)
    work = new_work_dir(spark, "collocations")
    texts = _hashed_texts(docs, text_col, lang_col)
    levels: list[DataFrame] = []
    table = None
    for n in range(longest + 1):
        levels.append(materialize(frequent_runs(texts, n, least, table, bits), f"{work}/{n}"))
        table = bit_table(levels[-1], "run") if n else None
    runs = reduce(DataFrame.union, levels)
    alone = materialize(runs.where("low = high"), f"{work}/runs")
    phrases = _read_phrases(texts, alone, longest, bits)
    mixed = materialize(runs.where("low != high"), f"{work}/mixed")
    if not mixed.isEmpty():
        phrases = phrases.union(_recounted_phrases(texts, mixed, longest, least, bits))
    return materialize(phrases, f"{work}/phrases")


def phrase_collocations(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
                        longest: int = LONGEST, least: int = LEAST, inside: int = INSIDE,
                        top: int = TOP, bits: int = 64) -> DataFrame:
    """The ``top`` phrases of every language whose words attract each other most.

    Words are what spaces and tabs separate, lower-cased from A to Z; phrases do
    not reach over punctuation or line ends.  A phrase that occurs ``a`` times is
    cut in two at every place; with ``l`` and ``r`` occurrences of the parts its
    score is a million times a*a / (l*r), and the lowest cut counts.  Phrases that
    mostly stand inside a longer one are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the
    language) and ``score``.  Null texts count as empty, a null language as
    ``und``; repeated rows count each; an empty table gives no rows; other columns
    are not read.
    """
    phrases = frequent_phrases(docs, text_col=text_col, lang_col=lang_col, longest=longest,
                               least=least, bits=bits)
    several = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(start: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    def counted(name: str, n: str) -> DataFrame:
        return phrases.where("size > 0").select("lang", F.col("phrase").alias(name),
                                                F.col("n").alias(n))

    k = F.col("k")
    cuts = (several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), k).alias("left"),
                    part(k + 1, F.col("size") - k).alias("right"))
            .join(counted("left", "l"), ["lang", "left"])
            .join(counted("right", "r"), ["lang", "right"]))
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    scored = (cuts.withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * (a * a))
              .withColumn("under", l * r).withColumn("score", F.expr("over div under"))
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    # For every phrase, how often a longer one around it occurs at most.
    shorter = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda start: part(start, n))))
    around = (several.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (scored.join(around, ["lang", "phrase"], "left")
              .where(F.coalesce("around", F.lit(0)) * 100 < F.col("a") * inside)
              .select("lang", "phrase", "a", "cut.*")
              .withColumn("rank", F.row_number().over(best).cast("bigint"))
              .where(F.col("rank") <= top))
    return ranked.join(phrases.where("size = 0").select("lang", "n"), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of two and three words in each language."""
    return phrase_collocations(read_table(spark, tables_dir, "documents"))
