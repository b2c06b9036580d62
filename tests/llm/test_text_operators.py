"""Every text operator on small made-up rows, against brute force, with nulls,
empty texts, repeated rows, clashing column names and an empty table."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeload.llm import (exact_search, fingerprints, jaccard_join, license_scan, packing,
                          personal_data, pieces, sharding, substring_dedup, toxicity)

COLUMNS = "doc_id bigint, text string, id string, size string, score string, start string"


def words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


PASSAGE = words(1000, 60)
BASE = words(1, 200)
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE + " one more word"), (4, words(2, 150)), (5, None), (6, ""),
    (7, " \n "), (8, "two words"), (9, "Two\tWORDS"), (10, words(3, 80) + " " + PASSAGE),
    (11, words(4, 80) + " " + PASSAGE + " " + words(5, 30)), (12, words(6, 3000)),
    (13, "é😀 日本 text"), (13, "é😀 日本 text"), (None, words(7, 20))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y", None, "z") for i, t in TEXTS], COLUMNS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], COLUMNS)


def test_shards_are_even_and_slots_gapless(spark, docs, none):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 3 == 0, "same").otherwise(F.repeat(F.lit("x"), (F.col("id") % 50)
                                                         .cast("int"))).alias("text"))
    for piece_rows in (1_000_000, 50):
        found = sharding.even_shards(rows, 7, piece_rows=piece_rows).toPandas()
        assert found["size"].sum() == rows.select(
            F.sum(F.octet_length("text") + 16)).first()[0]
        per = found.groupby("shard").agg(size=("size", "sum"), n=("slot", "size"),
                                         last=("slot", "max"), slots=("slot", "nunique"))
        assert len(per) == 7 and per["size"].max() - per["size"].min() <= 200
        assert (per["n"] == per["last"] + 1).all() and (per["n"] == per["slots"]).all()
    assert sharding.even_shards(docs, 4).count() == len(TEXTS)
    assert sharding.even_shards(none, 4).count() == 0


def test_packing_matches_the_tokenizer_and_fills_sequences(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    odd = ["a  b", " a b ", "a\n b", "don't\n\n", "\n", "\ta b", "<|endoftext|> a", "a <|endoftext|>", "x<|endoftext|><|endoftext|>\n\n y", "a\r\nb", "",
           "x\u0085 a", *(t or "" for _, t in TEXTS)]
    for text, raw in zip(odd, packing.tokenizer(path).encode(odd)):
        assert np.frombuffer(raw, "<u4").tolist() == reference.encode(
            text, add_special_tokens=False).ids
    found = packing.pack_documents(docs, path, capacity=64, with_ids=True).toPandas()
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.groupby("sequence_id")["length"].cumsum() - found["length"]
            == found["offset"]).all()
    assert found.groupby("sequence_id")["length"].sum().max() <= 64
    assert found["sequence_id"].nunique() <= 1.1 * found["length"].sum() / 64 + 1
    whole = [
        i for ids in found[found["doc_id"] == 12].sort_values("piece")["ids"] for i in ids]
    assert whole == reference.encode(dict(TEXTS)[12], add_special_tokens=False).ids + [2]
    assert packing.pack_documents(none, path).count() == 0
    # token ids are not moved between tasks
    plan = packing.pack_documents(docs, path, with_ids=True)._jdf.queryExecution().executedPlan()
    assert "Exchange" not in plan.toString().split("BroadcastExchange")[0]


def test_best_fit_plan_places_every_piece_once():
    counts = {700: 5, 400: 3, 300: 9, 200: 1, 124: 2, 1: 40}
    used: dict[int, int] = {}
    for length, runs in packing.best_fit_plan(counts, 1024).items():
        ranks = [r.rank for r in runs] + [counts[length]]
        for run, end in zip(runs, ranks[1:]):
            for k in range(end - run.rank):
                sequence = run.sequence + k // run.each
                assert used.get(sequence, 0) == run.offset + k % run.each * length
                used[sequence] = used.get(sequence, 0) + length
    assert max(used.values()) <= 1024 and len(used) == 8


def test_components_match_brute_force(spark, docs, none):
    def shingled(text: str | None) -> set:
        w = (text or "").encode().lower().split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    draw = random.Random(5)
    rows = list(TEXTS[:13])
    for k in range(60):  # near copies of one text, some nearer than others
        own = BASE.split()
        for _ in range(draw.randrange(6)):
            own[draw.randrange(len(own))] = f"w{k}"
        rows.append((100 + k, " ".join(own)))
    sets = {i: shingled(t) for i, t in rows}
    lowest = {i: i for i in sets}
    for _ in rows:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    lowest[a] = min(lowest[a], lowest[b])
        if all(lowest[lowest[i]] == lowest[i] for i in lowest):
            break
    found = jaccard_join.near_duplicate_components(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(sets[i]), lowest[i]) for i in sets}
    kept = jaccard_join.keep_one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [
        0, 1, 4, 5, 6, 7, 8, 10, 11, 12, 13, 13]
    assert jaccard_join.near_duplicate_components(none).count() == 0


def test_repeated_passages_go_and_first_ones_stay(docs, none):
    found = substring_dedup.remove_repeated_passages(docs, report="cut")
    assert found.columns == [*docs.columns, "cut"]
    text = {r["doc_id"]: r["text"] for r in found.collect()}
    before = dict(TEXTS)
    for same in (1, 4, 5, 6, 7, 8, 9, 10, 12, 13, None):
        assert text[same] == before[same]
    assert text[2] == "" and len(text[3]) < 100
    assert len(before[11]) - len(text[11]) > len(PASSAGE) / 2
    assert text[11].startswith(words(4, 80)) and text[11].endswith(words(5, 30))
    assert substring_dedup.remove_repeated_passages(none).count() == 0


def test_repeated_passages_go_up_to_their_true_ends(spark):
    short = [words(2000 + k, 52) for k in range(40)]
    rows = [(k, f"{words(3000 + k, 60)} <{p}> {words(4000 + k, 60)}") for k, p in enumerate(short)]
    rows += [(100 + k, f"{words(5000 + k, 60)} ({p}) {words(6000 + k, 60)}")
             for k, p in enumerate(short)]
    # Chunks of one repeated letter are all cut by length, so they begin anywhere.
    rows += [(200, "é" * 900 + words(7000, 60)), (201, words(7001, 30) + "é" * 900),
             (202, f"{words(7002, 30)} [{PASSAGE}] {words(7003, 9)} ({PASSAGE})")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    text = {r["doc_id"]: r["text"]
            for r in substring_dedup.remove_repeated_passages(table).collect()}
    for k in range(40):
        assert text[k] == rows[k][1]
        assert text[100 + k] == f"{words(5000 + k, 60)} () {words(6000 + k, 60)}"
    assert text[200].lstrip("é") == words(7000, 60) and text[200].startswith("é" * 100)
    assert text[201].rstrip("é") == words(7001, 30)
    assert text[202] == f"{words(7002, 30)} [{PASSAGE}] {words(7003, 9)} ()"


def test_toxicity_learns_a_word_and_keeps_columns(spark, docs, none):
    # Made-up texts: the word "zzbad" alone decides the label.
    rows = [(k, words(k, 40) + (" zzbad!" if k % 3 == 0 else ""), int(k % 3 == 0))
            for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"))
    scored = toxicity.score_toxicity(table, model).where(
        toxicity.held_out(F.col("doc_id"))).toPandas()
    assert ((scored["score"] >= 0.5) == (scored["toxic"] == 1)).mean() > 0.97
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS)
    blank = toxicity.train(none, none.select("doc_id", F.lit(1).alias("toxic")))
    assert toxicity.score_toxicity(none, blank).count() == 0


def test_personal_data_spans_and_redaction(spark, docs, none):
    # Invented addresses and numbers; the card number is a public test number.
    rows = [(1, "é😀 4111 1111 1111 1111, not 4111-1111-1111-1112; me@x.org"),
            (2, "1.2.3.4.5.6.7.8 and 999.1.1.1, +1 (23) 456-7890."),
            (3, "GB82 WEST 1234 5698 7654 32 but GB83 WEST 1234 5698 7654 32"),
            (4, "my ssn: 078-05-1120" + " " * 60 + "078-05-1120"), (5, None), (6, "9" * 50_000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: [(s["kind"], r["text"][s["start"]:s["end"]]) for s in r["s"]]
             for r in table.withColumn("s", personal_data.personal_data(F.col("text"))).collect()}
    assert found == {
        1: [("email", "me@x.org"), ("card", "4111 1111 1111 1111")],
        2: [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("phone", "+1 (23) 456-7890")],
        3: [("iban", "GB82 WEST 1234 5698 7654 32")], 4: [("ssn", "078-05-1120")], 5: [], 6: []}
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact_personal_data(table).collect()}
    assert clean[1] == "é😀 [CARD], not 4111-1111-1111-1112; [EMAIL]" and clean[5] is None
    assert personal_data.redact_personal_data(docs).columns == docs.columns
    assert personal_data.redact_personal_data(none).count() == 0


def test_account_numbers_end_where_their_country_says(spark):
    # Public example numbers in made-up sentences; ZZ is no country.
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    check = next(k for k in range(2, 99) if int(f"123456789013535{k:02}") % 97 == 1)
    free = f"ZZ{check:02}12345678901"
    rows = [(f"{german} Please pay", [german]),
            (f"é😀 {german} 2024 EUR {british} NOW", [german, british]),
            (f"{german[:4]} {german} A", [german]), (f"{german}X and {german[:-1]}1 A", []),
            (f"To {free} Now", [free]), (f"{british}, {german}", [british, german])]
    table = spark.createDataFrame([(t,) for t, _ in rows], "text string")
    found = table.select("text", personal_data.personal_data(F.col("text")).alias("s")).collect()
    assert [[r["text"][s["start"]:s["end"]] for s in r["s"] if s["kind"] == "iban"]
            for r in found] == [wanted for _, wanted in rows]
    clean = personal_data.redact_personal_data(table).first()["text"]
    assert clean == "[IBAN] Please pay"


def test_sketches_recover_exact_differences(spark):
    rows = []
    for k, (shared, left, right) in enumerate([(0, 0, 0), (5, 0, 0), (30, 2, 3), (3, 40, 60),
                                               (0, 0, 25), (0, 150, 120), (900, 4000, 10)]):
        common = [words(10 * k + 1, 3) + str(i) for i in range(shared)]
        rows.append((k, "\n".join(common + [f"l{k}{i}" for i in range(left)]),
                     "\n".join(common + [f"r{k}{i}" for i in range(right)])))
    # Many small pairs, so that some get stuck and need another try.
    rows += [(k, "\n".join(f"{k} {i}" for i in range(k % 7)), f"{k} 1\n{k} x")
             for k in range(10, 2000)]
    table = spark.createDataFrame(rows, "pair bigint, a string, b string")
    a, b = (fingerprints.paragraph_digests(F.col(c)) for c in "ab")
    pairs = table.select("pair", a.alias("a"), b.alias("b"))
    found = {r["pair"]: sorted(r["differing"])
             for r in fingerprints.differing_digests(pairs).collect()}
    same = fingerprints.fingerprint(F.col("a")) == fingerprints.fingerprint(F.col("b"))
    for row in pairs.withColumn("same", same).collect():
        wanted = sorted(set(row["a"]) ^ set(row["b"]))
        assert found.get(row["pair"], []) == wanted
        assert row["pair"] > 9 or row["same"] == (not wanted)


def test_texts_of_one_line_show_partial_edits(spark):
    rows = []
    for k, n in enumerate([8, 20, 100, 1000, 5000]):
        text = words(k, n)
        half = len(text) // 2
        rows.append((text, text[:half] + words(k + 50, n)[:half], words(k + 90, n)))
    rows.append(("日本語の文章はここから始まりますが空白はない", "日本語の文章はここから違う内容になりました", "全然別物"))
    table = spark.createDataFrame(rows, "text string, edited string, other string")
    for row in fingerprints.compare_versions(table, "text", ["edited", "other"]).collect():
        assert 0.2 < row["near_edited"] < 0.8 and row["near_other"] < 0.1


def test_versions_of_odd_rows_keep_their_rows(spark):
    rows = [(None, "one line", "one line"), (None, None, ""), (1, "", "text"), (1, "", "text"),
            (2, " \n\t", None)]
    table = spark.createDataFrame(rows, "near bigint, text string, other string").withColumn(
        "fingerprint", F.lit("an earlier one"))
    found = fingerprints.compare_versions(table, "text", ["other"])
    assert sorted((str(r["near"]), r["near_other"]) for r in found.collect()) == [
        ("1", 0.0), ("1", 0.0), ("2", 1.0), ("None", 1.0), ("None", 1.0)]
    assert fingerprints.compare_versions(table.limit(0), "text", ["other"]).count() == 0


def test_search_matches_brute_force_with_ties(spark):
    draw = np.random.Generator(np.random.PCG64(3))
    table = {int(i): draw.integers(-9, 10, 6).tolist() for i in draw.permutation(300)}
    table[500] = table[7]
    rows = [*table.items(), (600, None), (None, [1] * 6), (601, [1, 2])]
    vectors = spark.createDataFrame(rows, "id bigint, vector array<bigint>")
    found = exact_search.top_by_product(vectors, vectors.where("id % 20 = 0"), 5, block_rows=100,
                                        block_queries=4).orderBy("query_id", "rank").collect()
    wanted = []
    for q in sorted(i for i in table if i % 20 == 0):
        scores = sorted((-int(np.dot(table[q], v)), i) for i, v in table.items() if i != q)
        wanted += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert [tuple(r) for r in found] == wanted
    raw = spark.createDataFrame([([1.5, -0.0001],), ([float("nan")],), ([None],), ([],), (None,)],
                                "v array<float>")
    assert [r[0] for r in raw.select(exact_search.quantised(F.col("v"))).collect()] == [
        [1536, -1], None, None, None, None]


def test_search_keeps_large_components_or_says_so(spark):
    raw = spark.createDataFrame([([2.0 ** 41, 1.0],), ([float("inf"), 1e300],)], "v array<double>")
    assert [r[0] for r in raw.select(exact_search.quantised(F.col("v"))).collect()] == [
        [2 ** 51, 1024], None]
    with pytest.raises(Exception, match="too large"):
        spark.createDataFrame([([1e300],)], "v array<double>").select(
            exact_search.quantised(F.col("v"))).collect()
    ids = np.arange(3)
    rows = np.array([[2 ** 62, -5], [-2 ** 63, 7], [2 ** 51, 1]])
    found, scores = exact_search.SlicedIndex(ids, rows).top(np.array([1, -3]), 2, 1)
    assert found.tolist() == [0, 2] and sorted(scores.tolist()) == [2 ** 51 - 3, 2 ** 62 + 15]
    with pytest.raises(OverflowError, match="64 bits"):
        exact_search.SlicedIndex(ids, rows).top(np.array([4, 0]), 1, 1)


def test_pieces_score_best_and_decode(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = pieces.PieceModel(path)
    for text in ["hello there world", "x" * 300, "日本 é", "  a  b "]:
        marked = pieces.SPACE + text.replace(" ", pieces.SPACE)
        best = [0.0]
        for end in range(1, len(marked) + 1):
            whole = [best[s] + model.scores[marked[s:end]][0] for s in range(end)
                     if marked[s:end] in model.scores]
            best.append(max([*whole, best[-1] + model.byte_score
                             * len(marked[end - 1].encode())]))
        score = {i: s for s, i in model.scores.values()} | {
            i: model.byte_score for i in model.bytes.values()}
        ids = [i for run in model.segment(marked) for i in run]
        assert ids == model.encode(text) and model.decode(ids) == text
        assert abs(sum(score[i] for i in ids) - best[-1]) < 1e-6
    back = pieces.decode_pieces(pieces.encode_pieces(docs, path), path, name="again")
    assert all((r["text"] or "") == r["again"] for r in back.collect())
    assert pieces.encode_pieces(none, path).count() == 0


def test_pieces_search_known_parts_of_words_once(monkeypatch):
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    apart = model.encode("there\nthere") + model.encode("word\nword")
    monkeypatch.setattr(model, "segment", None)
    assert model.decode(model.encode("word\nthere")) == "word\nthere"
    assert set(model.encode("word\nthere")) <= set(apart)


def test_license_notices_are_found_whole(spark, docs, none):
    rows = [(k, words(k, 50) + ". " + notice + ". " + words(k + 50, 40))
            for k, notice in enumerate(license_scan.NOTICES.values())]
    rows += [(90, "Licensed under nothing"), (91, None), (92, "the mit license")]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {(r["doc_id"], r["license"]) for r in found.collect()} == set(
        enumerate(license_scan.NOTICES))
    assert license_scan.license_notices(docs).count() == 0
    assert license_scan.license_notices(none).count() == 0


def test_license_texts_and_headers_are_found(spark):
    texts = license_scan.license_texts()
    rows = [(k, f"{words(k, 45)}\n{text}\n{words(k + 50, 40)}") for k, (_, text) in enumerate(texts)]
    found = license_scan.license_notices(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {(r["doc_id"], r["license"]) for r in found.collect()}
    assert set(enumerate(name for name, _ in texts)) <= got
    short = {k for k, (_, text) in enumerate(texts) if len(text) < 5000}
    assert {(k, name) for k, name in got if k in short} == {(k, texts[k][0]) for k in short}


def test_halves_of_a_license_in_two_rows_are_none(spark):
    """Rows that share an id, or have none, are texts of their own."""
    text = dict(license_scan.license_texts())["MIT"].split()
    half = len(text) // 2
    rows = [(n, " ".join(part)) for n in (1, None) for part in (text[:half], text[half:])]
    found = license_scan.license_notices(spark.createDataFrame(
        [*rows, (2, " ".join(text))], "doc_id bigint, text string"))
    assert [(r.doc_id, r.license) for r in found.collect()] == [(2, "MIT")]


def test_sketches_are_peeled_in_tasks_of_bounded_size(spark, monkeypatch):
    frame = type(spark.range(1))
    asked, repartition = [], frame.repartition
    monkeypatch.setattr(fingerprints, "TASK_DIGESTS", 100)
    monkeypatch.setattr(frame, "repartition",
                        lambda df, *by: asked.append(by[0]) or repartition(df, *by))
    # 20 pairs of 30 digests each, of which every pair shares all but two
    pairs = spark.range(20).selectExpr("id pair", "sequence(id, id + 14) a", "sequence(id + 1, id + 15) b")
    found = {r.pair: sorted(r.differing) for r in fingerprints.differing_digests(pairs).collect()}
    assert found == {k: [k, k + 15] for k in range(20)}
    assert asked[0] == 7
