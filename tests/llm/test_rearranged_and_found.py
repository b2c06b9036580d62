"""Rearranged documents, nearest neighbours and collocations on small made-up
rows, against brute force, with nulls, repeated rows and an empty table."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lakeload.llm import collocations, middle_filling, neighbour_search

COLUMNS = "doc_id bigint, text string, lang string, id string, n string, run string, vector string"


def table(spark, rows):
    return spark.createDataFrame([(*row, "a", "b", "c", "d") for row in rows], COLUMNS)


def restored(form: str, output: str) -> str:
    if form == "plain":
        return output
    order = {"psm": "<P>(.*)<S>(?P<s>.*)<M>(?P<m>.*)", "spm": "<S>(?P<s>.*)<P>(.*)<M>(?P<m>.*)"}
    found = re.fullmatch(order[form], output, re.DOTALL)
    return found[1 if form == "psm" else 2] + found["m"] + found["s"]


def test_rearranged_documents_hold_their_text(spark):
    rows = [(1, "é😀 日本\n" * 3000, "en"), (2, None, "en"), (3, "", None), (4, "<P> stays", "en"),
            (None, "without id", "en"), (5, "same", "en"), (5, "same", "en"), (5, "other", "en"),
            *((n, f"text {n} " * (n % 40), "en") for n in range(10, 200))]
    found = middle_filling.fill_in_middle(table(spark, rows)).toPandas()
    assert set(found["form"]) == {"plain", "psm", "spm"}
    assert Counter(map(restored, found["form"], found["output"])) == Counter(
        text or "" for _, text, _ in rows)
    known = found[found["doc_id"] == 1].iloc[0]
    draws = [int(hashlib.sha256(b"1:1").hexdigest()[k:k + 8], 16) % 18001 for k in (0, 8)]
    assert (known["n"], known["prefix_chars"]) == (18000, min(draws))
    assert known["prefix_chars"] + known["middle_chars"] == max(draws)

    digests = middle_filling.output_digests(table(spark, rows)).toPandas()
    assert Counter(digests["output_sha256"]) == Counter(
        hashlib.sha256(text.encode()).hexdigest() for text in found["output"])
    assert Counter(digests["restored_sha256"]) == Counter(
        hashlib.sha256((text or "").encode()).hexdigest() for _, text, _ in rows)
    for function in (middle_filling.fill_in_middle, middle_filling.output_digests):
        assert function(table(spark, [])).count() == 0


@pytest.mark.parametrize("list_rows", [20, 10_000])
def test_neighbours_are_found(spark, list_rows):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 8)) * 3
    x = centres[draw.integers(0, 12, 1500)] + draw.normal(size=(1500, 8))
    x[100:400] = x[7]
    rows = [(i, v.tolist(), "a", "b") for i, v in enumerate(x)]
    rows += [(5000, None, "a", "b"), (5001, [0.0] * 8, "a", "b"), (5002, [1.0], "a", "b"),
             (5003, [None] * 8, "a", "b"), (5004, [float("nan")] * 8, "a", "b"),
             (5005, [float("inf")] * 8, "a", "b"), (None, x[0].tolist(), "a", "b"), rows[3]]
    columns = "vec_id bigint, embedding array<double>, id string, list string"
    vectors = spark.createDataFrame(rows, columns)
    found = neighbour_search.nearest_neighbours(
        vectors, vectors.where("vec_id % 50 = 0 or vec_id = 101"), 20,
        list_rows=list_rows).toPandas()
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = x @ x[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(x)), -scores.round(9)))[:20]
        hits += len(set(best) & set(own["vec_id"]))
        assert own["rank"].tolist() == list(range(1, 21)) and query not in set(own["vec_id"])
        assert np.allclose(own["score"], scores[own["vec_id"]])
        if list_rows > len(x) or query == 101:
            assert own["vec_id"].tolist() == best.tolist()
    assert found["query_id"].nunique() == 31
    assert hits >= 0.9 * len(found)
    assert neighbour_search.nearest_neighbours(vectors.limit(0), vectors).count() == 0
    assert neighbour_search.nearest_neighbours(vectors, vectors.limit(0)).count() == 0


def counted_by_hand(rows, least: int):
    """Collocations of up to three words by plain counting."""
    runs, words = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            runs.update((lang, tuple(found[i:i + n])) for n in (1, 2, 3)
                        for i in range(len(found) - n + 1))
    phrases = {run: a for run, a in runs.items() if len(run[1]) > 1 and a >= least}
    around: Counter = Counter()
    for (lang, run), a in phrases.items():
        for inner in (run[:2], run[1:]) if len(run) == 3 else ():
            around[lang, inner] = max(around[lang, inner], a)
    out = {}
    for (lang, run), a in phrases.items():
        if 100 * around[lang, run] < 50 * a:
            score, k = min((10 ** 6 * a * a // (runs[lang, run[:k]] * runs[lang, run[k:]]), k)
                           for k in range(1, len(run)))
            out.setdefault(lang, []).append((-score, -a, " ".join(run).encode(),
                                             runs[lang, run[:k]], runs[lang, run[k:]]))
    return {(lang, rank, text.decode(), -a, left, right, words[lang], -score)
            for lang, found in out.items()
            for rank, (score, a, text, left, right) in enumerate(sorted(found), 1)}


@pytest.mark.parametrize("bits", [64, 9])
def test_collocations_equal_plain_counts(spark, bits):
    draw = random.Random(5)
    vocabulary = ["new", "York", "é😀", "the", "of", "a-b", "日本", "İx", "city", "state"]

    def text(n: int) -> str:
        return "".join(draw.choice(vocabulary) + draw.choice([" ", " ", " \t", ", ", "\n", "!"])
                       for _ in range(n))

    rows = [(n, text(draw.randint(0, 60)), draw.choice(["en", "de", None])) for n in range(60)]
    rows += [(100, text(900), "en"), (101, None, "en"), (102, "", None), (103, " \n.", "fr"),
             *[(104, "New York city of the state", "en")] * 12]
    found = collocations.phrase_collocations(table(spark, rows), least=5, bits=bits).collect()
    assert len(found) > 50 and set(map(tuple, found)) == counted_by_hand(rows, 5)
    assert collocations.phrase_collocations(table(spark, [])).count() == 0


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    """Runs of words that reach over the end of a block count once."""
    rows = pa.RecordBatch.from_pydict({
        "text": ["one two three four five six seven " * 9, None, "a b", "x" * 99 + " y"],
        "lang_hash": [3, 3, 4, 4]})

    def runs() -> list[tuple[int, int, int]]:
        return sorted((int(row[k]), int(run[k]), int(check[k]))
                      for words, row, again, _ in collocations.located_words(rows, 3)
                      for run, check, whole in [collocations.fingerprints(words, 3)]
                      for k in np.flatnonzero(whole & ~again[2:]))

    whole = runs()
    assert len(whole) == 61
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 40)
    assert runs() == whole
