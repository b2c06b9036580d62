"""Document fingerprints that subtract: invertible Bloom lookup sketches.

The paragraphs of a text, long ones cut into pieces at places that their own
characters choose, are hashed into the cells of a sketch, one cell in each of its
three parts.  A cell holds how many digests fell into it, their XOR and the XOR
of their hashes.  Subtracting the sketches of two texts cancels what they share.
A cell then left with one digest gives it away, and taking that out of its other
two cells frees the next one, until all differing digests are recovered.  Pairs
that get stuck are tried again with larger sketches.

Sketches for comparison are rows of one table, a row per cell in use, so very long
texts need no large value in any row, and subtracting and peeling are aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.session import materialize, new_work_dir

#: Cells in each of the three parts of the sketch that stands for a text.
PART_CELLS = 8
_PARTS = 3
#: Texts up to so many characters have their pairs of neighbouring words hashed too,
#: because they have too few pieces to show a partial edit.
SHORT_TEXT = 400
#: A piece has 24 characters or more and ends with a line, after punctuation, after
#: a word in -d or -y (about every sixth English word), or where Japanese endings do.
#: Where no such place comes, it ends after 400 characters.
PIECES = (r"[^\n]{23,400}?(?:[dy]\s|[.,;:!?)}>]\s?|[。、，！？；]"
          r"|[\x{3040}-\x{309F}](?![\x{3040}-\x{309F}]))|[^\n]{1,400}")
#: Passes over the parts of a sketch in one try; roomy sketches need fewer.
PASSES = 9
#: Digests whose sketches one task subtracts and peels.  It holds the cells of all
#: passes at once, a few KB for every digest, so this bounds its memory.
TASK_DIGESTS = 100_000


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit hashes of the pieces of a text, which cover every character
    of lines that hold more than white space; a null or empty text has none.

    Short texts add their pairs of neighbouring words.  There, scripts without
    spaces are cut after every character.
    """
    text = F.coalesce(text, F.lit(""))
    pieces = F.filter(F.regexp_extract_all(text, F.lit(PIECES), F.lit(0)),
                      lambda p: p.rlike(r"\S"))

    def pairs(words: Column) -> Column:
        return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))),
                          F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))),
                          lambda a, b: F.xxhash64(a, b))

    # The array around the words keeps them from being split once per use.
    words = F.array(F.filter(F.split(text, r"\s+|(?<=[\x{2E80}-\x{D7FF}])"), lambda w: w != ""))
    short = F.when(F.length(text) <= SHORT_TEXT, F.flatten(F.transform(words, pairs)))
    return F.array_distinct(F.concat(F.transform(pieces, lambda p: F.xxhash64(p)),
                                     F.coalesce(short, F.lit([]).cast("array<bigint>"))))


def _cell(digest: Column, part: int, size: Column | int) -> Column:
    """The cell of a digest in one part of a sketch with ``size`` cells per part."""
    size = F.lit(size) if isinstance(size, int) else size
    return (F.pmod(F.xxhash64(digest, F.lit(part)), size) + part * size).cast("int")


def fingerprint(digests: Column) -> Column:
    """The smallest sketch as text: per cell in use its number, count and XOR of digests.

    Equal texts have equal fingerprints; an empty text has an empty one.
    """
    placed = F.transform(digests, lambda d: F.struct(
        d.alias("key"), *(_cell(d, part, PART_CELLS).alias(f"at{part}")
                          for part in range(_PARTS))))

    def cells(own: Column, part: int) -> Column:
        def shown(at: Column) -> Column:
            inside = F.filter(own, lambda d: d[f"at{part}"] == at)
            total = F.aggregate(inside, F.lit(0).cast("bigint"),
                                lambda x, d: x.bitwiseXOR(d["key"]))
            return F.when(F.size(inside) > 0, F.concat_ws(
                ":", at.cast("string"), F.size(inside).cast("string"), F.lower(F.hex(total))))
        first = part * PART_CELLS
        return F.transform(F.sequence(F.lit(first), F.lit(first + PART_CELLS - 1)), shown)

    # The array around them keeps the placed digests from being computed per cell.
    return F.element_at(F.transform(F.array(placed), lambda own: F.array_join(
        F.concat(*(cells(own, part) for part in range(_PARTS))), ",")), 1)


def _subtracted(pairs: DataFrame, room: int) -> DataFrame:
    """Cells in which the sketches of ``a`` and ``b`` differ, for every pair."""
    signed = F.concat(F.transform("a", lambda d: F.struct(F.lit(1).alias("n"), d.alias("key"))),
                      F.transform("b", lambda d: F.struct(F.lit(-1).alias("n"), d.alias("key"))))
    digests = pairs.select("pair", (room * (F.size("a") + F.size("b")) + 4).alias("size"),
                           F.explode(signed).alias("d")).select("pair", "size", "d.*")
    placed = digests.select(
        "pair", "size", "n", "key", F.xxhash64("key").alias("check"),
        F.explode(F.array(*(_cell(F.col("key"), part, F.col("size"))
                            for part in range(_PARTS)))).alias("cell"))
    return _summed(placed.withColumn("found", F.lit(None).cast("bigint")))


def _summed(cells: DataFrame) -> DataFrame:
    """Add up rows of the same cell and leave out cells that hold nothing any more."""
    return (cells.groupBy("pair", "size", "cell")
            .agg(F.sum("n").alias("n"), F.bit_xor("key").alias("key"),
                 F.bit_xor("check").alias("check"), F.max("found").alias("found"))
            .where("n != 0 or key != 0 or check != 0 or found is not null"))


def _peeled(cells: DataFrame, part: int) -> DataFrame:
    """Take every digest that lies alone in a cell of one part out of the sketch.

    Each digest has one cell per part, so none is taken out twice.  The digest
    stays behind as ``found``.
    """
    alone = ((F.abs("n") == 1) & F.expr(f"cell div size = {part}")
             & (F.xxhash64("key") == F.col("check")))

    def row(cell: Column, n: Column, key: Column, check: Column, found: Column) -> Column:
        return F.struct(cell.alias("cell"), n.cast("bigint").alias("n"),
                        key.cast("bigint").alias("key"), check.cast("bigint").alias("check"),
                        found.cast("bigint").alias("found"))

    key, none, zero = F.col("key"), F.lit(None), F.lit(0)
    others = [row(_cell(key, other, F.col("size")), -F.col("n"), key, F.col("check"), none)
              for other in range(_PARTS) if other != part]
    after = F.when(alone, F.array(row(F.col("cell"), zero, zero, zero, key), *others)).otherwise(
        F.array(row(F.col("cell"), F.col("n"), key, F.col("check"), F.col("found"))))
    return _summed(cells.select("pair", "size", F.explode(after).alias("c"))
                   .select("pair", "size", "c.*"))


def differing_digests(pairs: DataFrame) -> DataFrame:
    """Recover the digests that only one text of each pair holds.

    ``pairs`` has a unique ``pair`` (bigint) and the digest arrays ``a`` and ``b``.
    Returns ``pair`` and ``differing``, the array of digests, for pairs that differ.
    Pairs whose sketches get stuck are tried again with twice the room until none is left.
    """
    work = new_work_dir(pairs.sparkSession, "sketches")
    digests = pairs.agg(F.sum(F.size("a") + F.size("b"))).first()[0] or 0
    tasks = digests // TASK_DIGESTS + 1
    room, done = 1, None
    while True:
        # One exchange by pair serves every aggregate that follows.
        cells = _subtracted(pairs.repartition(tasks, "pair"), room)
        for turn in range(PASSES):
            cells = _peeled(cells, turn % _PARTS)
        tried = materialize(cells.groupBy("pair").agg(
            F.collect_list("found").alias("differing"),
            F.max(F.expr("n != 0 or key != 0 or check != 0")).alias("stuck")), f"{work}/room={room}")
        found = tried.where("not stuck").select("pair", "differing")
        done = found if done is None else done.unionByName(found)
        stuck = tried.where("stuck").select("pair")
        if stuck.isEmpty():
            return done
        pairs, room = pairs.join(stuck, "pair", "left_semi"), 2 * room


def compare_versions(texts: DataFrame, text: str, others: Sequence[str]) -> DataFrame:
    """Fingerprint a text column and compare it with other text columns of the same row.

    The text columns are replaced by ``fingerprint``, ``<other>_fingerprint`` and
    ``near_<other>``: the digests that both sketches share as a part of all, from 0
    to 1.  Two empty or null texts are alike (1).  Every row is one of its own:
    repeated rows and null ids stay as they are, and an empty table stays empty.
    Columns that already have the name of a result are replaced by it.
    """
    columns, work = [text, *others], new_work_dir(texts.sparkSession, "fingerprints")
    results = {"fingerprint", *(f"{c}_fingerprint" for c in others), *(f"near_{c}" for c in others)}
    kept = [c for c in texts.columns if c not in results.union(columns)]
    digests = texts.select(F.struct(F.lit(0), *(F.col(f"`{c}`") for c in kept)).alias("row"), *(
        paragraph_digests(F.col(c)).alias(f"digests{i}") for i, c in enumerate(columns)))
    stored = materialize(digests.withColumn("id", F.monotonically_increasing_id()),
                         f"{work}/digests")
    n = len(others)
    pairs = stored.select(F.col("digests0").alias("a"), F.explode(F.array(*(
        F.struct((F.col("id") * n + i).alias("pair"), F.col(f"digests{i + 1}").alias("b"))
        for i in range(n)))).alias("other")).select("a", "other.*")
    counts = differing_digests(pairs).groupBy(F.expr(f"pair div {n}").alias("id")).agg(*(
        F.max(F.when(F.col("pair") % n == i, F.size("differing"))).alias(f"differing{i}")
        for i in range(n)))

    def near(i: int) -> Column:
        total = F.size("digests0") + F.size(f"digests{i + 1}")
        return F.when(total == 0, 1.0).otherwise(
            1 - F.coalesce(f"differing{i}", F.lit(0)) / total)

    return stored.join(counts, "id", "left").select(
        *(F.col("row")[c].alias(c) for c in kept),
        fingerprint(F.col("digests0")).alias("fingerprint"),
        *(fingerprint(F.col(f"digests{i + 1}")).alias(f"{c}_fingerprint")
          for i, c in enumerate(others)),
        *(near(i).alias(f"near_{c}") for i, c in enumerate(others)))
