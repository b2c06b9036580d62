"""Fill-in-the-middle documents, assembled by a secondary sort.

A model learns to fill gaps from texts whose middle part was moved to the end.
Every text is cut into prefix, middle and suffix, and each part into pieces of
bounded length, keyed by the document and the piece's place in the output.
Dealt by document and sorted by place, the pieces stream past in output order,
so texts can be put together, or digested without ever holding one whole.
Sorting the same pieces by their part restores the original text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.words import small_batches
from lakeload.session import read_table

#: What stands before prefix, middle and suffix in the output.
PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
#: Documents, in percent, that are rearranged, and those of them that start with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Characters in a piece.
PIECE_CHARS = 4096

_ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_ABOUT = ["id", "n", "form", "prefix_chars", "middle_chars"]
#: Where the form stands after the number of copies.
_FORM = 1 + _ABOUT.index("form")


def cut_places(doc_id: object, text: str) -> tuple[str, int, int]:
    """The form of a document and where its prefix and its middle end, drawn
    from a hash of the id.  Texts that hold one of the marks stay plain."""
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, share, order = (int(drawn[k:k + 8], 16) for k in (0, 8, 16, 24))
    if (not text or share % 100 >= REARRANGED
            or any(mark.decode() in text for mark in (PREFIX, MIDDLE, SUFFIX))):
        return "plain", 0, 0
    start, end = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    return "spm" if order % 100 < SUFFIX_FIRST else "psm", start, end


def _output_pieces(text: str, form: str, start: int, end: int) -> Iterator[bytes]:
    """The pieces of a document in output order, marks included."""
    parts = {PREFIX: text[:start], MIDDLE: text[start:end], SUFFIX: text[end:]}
    for mark, part in ([(b"", text)] if form == "plain"
                       else [(mark, parts[mark]) for mark in _ORDERS[form]]):
        yield mark + part[:PIECE_CHARS].encode()
        for at in range(PIECE_CHARS, len(part), PIECE_CHARS):
            yield part[at:at + PIECE_CHARS].encode()


def ordered_pieces(docs: DataFrame, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The pieces of all documents, those of one document together and in
    output order.  ``key`` stands for an id with its text; rows that repeat both
    are counted in ``copies`` instead of being written again, as far as one batch
    shows them.  What is known of the document stands beside its first piece."""
    small_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (f"key binary, place int, piece binary, copies bigint, id {id_type}, n bigint, "
              "form string, prefix_chars bigint, middle_chars bigint")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list] = {}
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text = text or ""
                key = hashlib.blake2b(f"{doc_id!r}\n{text}".encode(), digest_size=16).digest()
                if key in found:
                    found[key][3] += 1
                    continue
                form, start, end = cut_places(doc_id, text)
                about = [doc_id, len(text), form, *((None, None) if form == "plain"
                                                    else (start, end - start))]
                pieces = _output_pieces(text, form, start, end)
                found[key] = [key, 0, next(pieces), 1, *about]
                rows.append(found[key])
                rows += [[key, k, piece, None, *[None] * len(_ABOUT)]
                         for k, piece in enumerate(pieces, 1)]
            yield _batch(rows, out_types)

    out_types = _arrow_types(schema, docs.sparkSession)
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return (picked.mapInArrow(cut, schema).repartition("key")
            .sortWithinPartitions("key", "place"))


def _arrow_types(schema: str, spark: SparkSession) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def _batch(rows: list[list], types: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t.type) for c, t in zip(columns, types)], types.names)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, list]]:
    """Rows of sorted pieces, each with whether it starts a document.  Of pieces
    that several batches sent, one is passed on; a list of the copies of a first
    piece is completed before the next piece comes."""
    last: list | None = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if last is not None and row[:2] == tuple(last[:2]):
                if row[3]:
                    last[3] += row[3]
                continue
            if last is not None:
                yield last[1] == 0, last
            last = list(row)
    if last is not None:
        yield last[1] == 0, last


def fill_in_middle(docs: DataFrame, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Rearrange documents for training a model to fill in the middle.

    Returns per row the id, ``n`` (characters), ``form`` (``psm``, ``spm`` or
    ``plain``), ``prefix_chars``, ``middle_chars`` (null if plain) and ``output``.
    A null text counts as empty and stays plain; a null id is drawn for like an
    empty one; repeated rows give repeated rows; other columns are not read.
    """
    pieces = ordered_pieces(docs, id_col=id_col, text_col=text_col)
    about = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema[3:])
    schema = about + ", output string"
    types = _arrow_types(schema, docs.sparkSession)

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, text = None, []
        for first, row in _documents(batches):
            if first and head:
                yield _batch([[*head, b"".join(text).decode()]], types)
            if first:
                head, text = row[3:], []
            text.append(row[2])
        if head:
            yield _batch([[*head, b"".join(text).decode()]], types)

    return _repeated(pieces.mapInArrow(assemble, schema)).withColumnRenamed("id", id_col)


def _repeated(found: DataFrame) -> DataFrame:
    """One row per copy."""
    rest = [c for c in found.columns if c != "copies"]
    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
            .select(*rest))


def output_digests(docs: DataFrame, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """SHA-256 of every output of :func:`fill_in_middle` and of the text that is
    restored from it, in bounded memory however long a text is.

    The first pass digests the sorted pieces.  It also tells from the form and
    the marks alone to which part a piece belongs; sorted by part, within the
    same partitions, the pieces are the restored text.
    """
    pieces = ordered_pieces(docs, id_col=id_col, text_col=text_col)
    about = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema[3:])
    moved = f"key binary, part int, place int, piece binary, {about}, output_sha256 string"
    moved_types = _arrow_types(moved, docs.sparkSession)
    digests = f"{about}, output_sha256 string, restored_sha256 string"
    digest_types = _arrow_types(digests, docs.sparkSession)
    parts = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
    blank = [None] * (len(_ABOUT) + 2)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = key = sha = None
        part, rows, size = 0, [], 0
        for first, (own, place, piece, *info) in _documents(batches):
            if first:
                if head:
                    rows.append([key, -1, 0, None, *head, sha.hexdigest()])
                key, head, sha, part = own, info, hashlib.sha256(), 0
            sha.update(piece)
            if head[_FORM] != "plain" and piece[:3] in parts:
                part, piece = parts[piece[:3]], piece[3:]
            rows.append([own, part, place, piece, *blank])
            size += len(piece)
            if size > 1 << 20:
                yield _batch(rows, moved_types)
                rows, size = [], 0
        if head:
            rows.append([key, -1, 0, None, *head, sha.hexdigest()])
        yield _batch(rows, moved_types)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = sha = None
        for batch in batches:
            rows = []
            for _, part, _, piece, *info in zip(*(c.to_pylist() for c in batch.columns)):
                if part < 0:
                    if head:
                        rows.append([*head, sha.hexdigest()])
                    head, sha = info, hashlib.sha256()
                else:
                    sha.update(piece)
            yield _batch(rows, digest_types)
        if head:
            yield _batch([[*head, sha.hexdigest()]], digest_types)

    found = (pieces.mapInArrow(digest, moved).sortWithinPartitions("key", "part", "place")
             .mapInArrow(restore, digests))
    return _repeated(found).withColumnRenamed("id", id_col)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents, rearranged and restored."""
    return output_digests(read_table(spark, tables_dir, "documents"))
