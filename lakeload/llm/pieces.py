"""SentencePiece encoding and decoding with a streaming Viterbi search.

The best-scoring segmentation is found left to right.  Only the last few
positions, as many as the longest piece has characters, can still matter, so
older ones are dropped as soon as all surviving paths run through one boundary;
the ids before it are final.  Memory therefore does not grow with the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.words import small_batches
from lakeload.session import read_table

SPACE = "▁"
#: Characters between two looks for a common boundary.
STRIDE = 64
#: Remembered words per Python worker, and their greatest length.
CACHED_WORDS, CACHED_CHARS = 500_000, 64
#: What a byte costs more than the worst piece.
BYTE_PENALTY = 10.0

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceModel:
    """Pieces and scores of a SentencePiece model file with byte fallback.

    Spaces are written as U+2581, and one is put before the text.  Characters
    that no piece covers become one piece per byte.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if model.is_byte(i)}
        self._byte_values = {i: b for b, i in self.bytes.items()}
        scores = {p: (model.get_score(i), i) for i, p in enumerate(self.pieces)
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        # Pieces with a prohibitive score are never part of a best path.
        self.scores = {p: s for p, s in scores.items() if s[0] > -1e8}
        self.longest = max(map(len, self.scores))
        self.byte_score = min(s for s, _ in self.scores.values()) - BYTE_PENALTY
        #: Without pieces that reach over the start of a word, words are independent.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.scores)
        #: Neighbouring characters that some piece holds; every path parts all others.
        self.joined = {p[i:i + 2] for p in self.scores for i in range(len(p) - 1)}
        #: Score and id of every piece, and of beginnings that are no piece themselves.
        self._prefixes = {p[:i]: (-np.inf, []) for p in self.scores for i in range(1, len(p))}
        self._prefixes |= {p: (score, [i]) for p, (score, i) in self.scores.items()}
        self._spelt = [self.bytes_of(i) for i in range(len(self.pieces))]
        self._known: dict[str, list[int]] = {}

    def bytes_of(self, piece: int) -> bytes:
        """What an id stands for in UTF-8."""
        value = self._byte_values.get(piece)
        return self.pieces[piece].encode() if value is None else bytes([value])

    def segment(self, text: str) -> Iterator[list[int]]:
        """The ids of the best path, in runs, as they become final."""
        find, single, size, reach = self._prefixes.get, self.scores, len(text), self.longest
        base, best, step = 0, [0.0, *[-np.inf] * reach], [(0, [])] * (reach + 1)
        for start, char in enumerate(text):
            if start % STRIDE == 0:
                best += [-np.inf] * STRIDE
                step += [(0, [])] * STRIDE
            # All paths to ``start`` are known; extend the best one by every piece from here.
            at = start - base
            so_far, end = best[at], start + 1
            if char not in single:
                raw = char.encode("utf-8", "surrogatepass")
                spelt = so_far + self.byte_score * len(raw)
                if spelt > best[at + 1]:
                    best[at + 1], step[at + 1] = spelt, (start, [self.bytes[b] for b in raw])
            stop = end
            while stop <= size and (found := find(text[start:stop])):
                at += 1
                stop += 1
                total = so_far + found[0]
                if total > best[at]:
                    best[at], step[at] = total, (start, found[1])
            if end == size or end % STRIDE == 0 and end - base >= STRIDE + reach:
                paths = {end} if end == size else set(range(max(base, end - reach + 1), end + 1))
                while len(paths) > 1:
                    last = max(paths)
                    paths.remove(last)
                    paths.add(max(base, step[last - base][0]))
                meet = at = paths.pop()
                if meet > base:
                    ids: list[list[int]] = []
                    while at > base:
                        at, own = step[at - base]
                        ids.append(own)
                    yield [i for own in reversed(ids) for i in own]
                    best, step = best[meet - base:], step[meet - base:]
                    base = meet

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return [i for run in self.segment(text) for i in run]
        if len(self._known) > CACHED_WORDS:
            self._known = {}
        ids: list[int] = []
        for word in _WORD.findall(text):
            ids += self._known.get(word) or self._remembered(word, self._encode_word)
        return ids

    def _remembered(self, text: str, encode: Callable[[str], list[int]]) -> list[int]:
        found = self._known.get(text)
        if found is None:
            found = encode(text)
            if len(text) <= CACHED_CHARS:
                self._known[text] = found
        return found

    def _encode_word(self, word: str) -> list[int]:
        """Search a word part by part, cut where no piece can reach over."""
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.joined]
        if not cuts:
            return self._search(word)
        ids: list[int] = []
        for start, end in zip([0, *cuts], [*cuts, len(word)]):
            ids += self._remembered(word[start:end], self._search)
        return ids

    def _search(self, text: str) -> list[int]:
        return [i for run in self.segment(text) for i in run]

    def decode(self, ids: Iterable[int]) -> str:
        raw = b"".join(map(self._spelt.__getitem__, ids))
        return raw.decode("utf-8", "surrogatepass").replace(SPACE, " ")[1:]


_models: dict[str, PieceModel] = {}


def _model(path: str) -> PieceModel:
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_pieces(docs: DataFrame, model_path: str, *, text_col: str = "text",
                  name: str = "ids") -> DataFrame:
    """Add the ids of the best segmentation to all columns of ``docs``; a column
    called ``name`` is replaced.  Null and empty texts have no ids."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("array<int>")
    def encode(texts):
        model = _model(model_path)
        return texts.__class__([model.encode(t or "") for t in texts], dtype=object)

    return docs.withColumn(name, encode(F.col(text_col)))


def decode_pieces(docs: DataFrame, model_path: str, *, ids_col: str = "ids",
                  name: str = "text") -> DataFrame:
    """Add the text that ids stand for; null ids give an empty text.  A space
    character U+2581 in the original comes back as a plain space."""
    small_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def decode(ids):
        model = _model(model_path)
        return ids.__class__([model.decode([] if i is None else i) for i in ids], dtype=object)

    return docs.withColumn(name, decode(F.col(ids_col)))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of all documents, with the model in the folder that
    ``TOKENIZER_DIR`` names, and whether they decode to the text again."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(docs, path), path, name="decoded")
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))
