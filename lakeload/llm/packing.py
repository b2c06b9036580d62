"""Best-fit packing of tokenised documents into sequences, planned on counts.

Documents become pieces of at most ``capacity`` tokens.  The number of pieces
of each length (at most ``capacity`` numbers) is all that a best-fit plan
needs: it says which runs of ranks within a length go to which sequences and
where.  A piece's rank is its turn among the equally long ones of its own task plus
those of earlier tasks, so no piece is moved or sorted, and neither the Spark driver
nor any single task ever sees the documents.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.words import small_batches
from lakeload.session import materialize, new_work_dir, read_table

CAPACITY = 1024
END_ID = 2
#: Remembered words per Python worker.
CACHED_WORDS = 400_000

#: How byte-level BPE splits text before merging.
_SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary file, as little-endian uint32 bytes.

    A single space or line feed between other characters always starts a new
    token, so words are encoded once each and remembered; texts with other
    white space are encoded as a whole.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        vocabulary = model["model"]["vocab"]
        #: Tokens that stand for themselves wherever a text holds them.
        self._whole = {t["content"]: t["id"] for t in model.get("added_tokens") or []}
        self._at_whole = re.compile("(" + "|".join(map(re.escape, self._whole)) + ")")
        # The file writes each byte as a printable character: itself where it
        # is printable, else the next free one from U+0100 on.
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        hidden = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in vocabulary.items()
                 if all(c in byte_of for c in piece) and piece not in self._whole}
        self._encoding = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT,
                                           mergeable_ranks=ranks, special_tokens={})
        self._line_feed = int.from_bytes(self._encode("\n"), "little")
        #: By word, with its line feed if it follows one, else for use after a space.
        self._words: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        if any(token in text for token in self._whole):
            return b"".join(
                self._whole[part].to_bytes(4, "little") if part in self._whole
                else self._encode(part) for part in self._at_whole.split(text) if part)
        return self._encoding.encode_to_numpy(text).astype("<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words in one call, a line each, and cut at the line feeds."""
        if len(self._words) + len(words) > CACHED_WORDS:
            self._words = {}
        for before in ("\n", " "):
            own = [w for w in words if (w[:1] == "\n") == (before == "\n") and w.strip("\n")]
            if own:
                text = "".join(own) + "\n" if before == "\n" else " " + "\n ".join(own) + "\n"
                ids = self._encoding.encode_to_numpy(text).astype("<u4")
                ends = np.flatnonzero(ids == self._line_feed).tolist()
                if before == " ":
                    ends = [-1, *ends]
                raw = ids.tobytes()
                skip = before == " "
                for word, start, end in zip(own, ends, ends[1:]):
                    self._words[word] = raw[4 * (start + skip):4 * end]
        self._words |= {w: self._encode(w or " ") for w in words if not w.strip("\n")}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text in turn."""
        split: list[list[str] | None] = []
        for text in texts:
            words = text.split()
            gaps = text.count(" ") + text.count("\n")
            plain = (gaps == len(words) - 1 and len("".join(words)) + gaps == len(text)
                     and not any(token in text for token in self._whole))
            split.append(("\n" + text).replace("\n", " \n")[1:].split(" ") if plain else None)
        new = set().union(*filter(None, split)).difference(self._words)
        if new:
            self._learn(new)
        for text, words in zip(texts, split):
            if words is None:
                yield self._encode(text)
                continue
            found = list(map(self._words.get, words))
            # The line feed put before the first word is one token.
            yield self._encode(text) if None in found else b"".join(found)[4:]


_tokenizers: dict[str, ByteTokenizer] = {}


def tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of ``path``, loaded once per Python worker."""
    if path not in _tokenizers:
        _tokenizers[path] = ByteTokenizer(path)
    return _tokenizers[path]


def token_pieces(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id",
                 text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Cut every document's token ids, ended by ``end_id``, into pieces.

    Documents of more than ``capacity`` tokens are cut so that only the first
    piece can be shorter.  A null text counts as empty and gives the end id
    alone.  Returns the id, ``piece``, ``start``, ``length``, ``ids_crc32``, the
    task (``part``) and the piece's ``turn`` among equally long ones in it, and with
    ``with_ids`` the ``ids`` themselves.
    """
    small_batches(docs.sparkSession)
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = picked.schema["id"].dataType.simpleString()
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = tokenizer(tokenizer_path).encode, [0] * (capacity + 1)
        for batch in batches:
            rows, pieces, starts, lengths, crcs, turns, ids = [], [], [], [], [], [], []
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for row, encoded in enumerate(encode(texts)):
                tokens = encoded + end
                n = len(tokens) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    pieces.append(k)
                    starts.append(a)
                    lengths.append(b - a)
                    crcs.append(zlib.crc32(tokens[4 * a:4 * b]))
                    turns.append(seen[b - a])
                    seen[b - a] += 1
                    if with_ids:
                        ids.append(tokens[4 * a:4 * b])
            columns = [batch.column(0).take(pa.array(rows, pa.int64())),
                       pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()),
                       pa.array(lengths, pa.int64()), pa.array(crcs, pa.int64()),
                       pa.array(turns, pa.int64())]
            names = ["id", "piece", "start", "length", "ids_crc32", "turn"]
            if with_ids:
                # One buffer for all pieces, without an object for each.
                values = np.frombuffer(b"".join(ids), "<u4").view(np.int32)
                edges = np.cumsum([0, *lengths]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(values)))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = (f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, "
              "turn bigint")
    return (picked.mapInArrow(cut, schema + ", ids array<int>" * with_ids)
            .withColumn("part", F.spark_partition_id()).withColumnRenamed("id", id_col))


class Run(NamedTuple):
    """Pieces of one length from rank ``rank`` on: ``each`` of them go to every
    sequence from ``sequence`` on, the first at ``offset``."""

    rank: int
    sequence: int
    each: int
    offset: int


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> dict[int, list[Run]]:
    """Pack ``counts[length]`` pieces of every length, longest first, each into
    the fullest sequence with room for it.  Works on runs of sequences that are
    filled alike, so the effort does not depend on the number of pieces."""
    plan: dict[int, list[Run]] = {}
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # heaps of first sequences
    size: dict[int, int] = {}  # sequences in the run that starts there
    opened = 0
    for length in sorted((n for n, count in counts.items() if count), reverse=True):
        left, rank, runs = counts[length], 0, []
        free = length
        while left:
            while free < capacity and not room[free]:
                free += 1
            each = free // length
            if free == capacity and not room[free]:
                first, there = opened, -(-left // each)
                opened += there
            else:
                first = heapq.heappop(room[free])
                there = size.pop(first)
            full = min(there, left // each)
            for n, per in ((full, each), (1 if full < there and left > full * each else 0,
                                          left - full * each)):
                if n:
                    runs.append(Run(rank, first, per, capacity - free))
                    rest = free - per * length
                    if rest:
                        heapq.heappush(room[rest], first)
                        size[first] = n
                    rank, left = rank + n * per, left - n * per
                    first, there = first + n, there - n
            if there:
                heapq.heappush(room[free], first)
                size[first] = there
        plan[length] = runs
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Replace ``part`` and ``turn`` of :func:`token_pieces` by ``sequence_id`` and
    ``offset``.  ``pieces`` must be stored, since it is read more than once."""
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, new_work_dir(pieces.sparkSession, "piece-counts"))
    plan = best_fit_plan({r["length"]: r["n"] for r in
                          counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    before = counts.select("length", "part",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # At most ``capacity`` small rows per task, so that the ids stay where they are.
    ranked = (pieces.join(F.broadcast(before), ["length", "part"])
              .withColumn("rank", F.col("turn") + F.col("before"))
              .select(*(c for c in pieces.columns if c not in ("part", "turn")), "rank"))

    schema = ranked.drop("rank").schema
    tables = {n: np.array(runs, dtype=np.int64).reshape(-1, 4) for n, runs in plan.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch["length"].to_numpy(zero_copy_only=False)
            rank = batch["rank"].to_numpy(zero_copy_only=False)
            sequence, offset = np.empty_like(length), np.empty_like(length)
            for n in np.unique(length):
                own = length == n
                runs = tables[int(n)]
                run = runs[np.searchsorted(runs[:, 0], rank[own], side="right") - 1]
                nth, turn = np.divmod(rank[own] - run[:, 0], run[:, 2])
                sequence[own], offset[own] = run[:, 1] + nth, run[:, 3] + turn * n
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in schema.names), pa.array(sequence), pa.array(offset)],
                [*schema.names, "sequence_id", "offset"])

    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return ranked.mapInArrow(place, f"{out}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, *, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = CAPACITY, end_id: int = END_ID,
                   with_ids: bool = False) -> DataFrame:
    """Tokenise documents and place their pieces in sequences of ``capacity``.

    Null texts count as empty; null or repeated ids are carried along, each row
    being packed on its own; an empty table gives no rows; other columns are
    not read.  See :func:`token_pieces` for the columns, to which
    ``sequence_id`` and ``offset`` are added.
    """
    pieces = token_pieces(docs, tokenizer_path, id_col=id_col, text_col=text_col,
                          capacity=capacity, end_id=end_id, with_ids=with_ids)
    pieces = pieces.withColumnRenamed(id_col, "id")
    stored = materialize(pieces, new_work_dir(docs.sparkSession, "token-pieces"))
    return pack_pieces(stored, capacity).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with the byte-level
    BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                         "offset")
