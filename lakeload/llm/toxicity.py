"""Toxicity scores from a sparse logistic regression trained with FTRL-proximal.

Features are hashed single words, word pairs and pairs with one word between
them.  Every feature has its own learning rate, and the L1 term leaves most
weights at exactly zero, so the model is a short list that fits any broadcast.
Training reads a bounded sample of labelled documents; scoring reads all
documents, and nothing but their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.words import NOT_LETTERS, mix, small_batches, word_hashes
from lakeload.session import read_table

#: Hashed features; also the bound on the number of weights.
FEATURE_BITS = 20
#: Labelled documents that training reads at most.
TRAINING_ROWS = 16_000
EPOCHS = 5
#: One in so many documents is held out of training.
FOLDS = 5


class Ftrl(NamedTuple):
    """Learning rate scale and offset, L1 and L2 strength."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 1.0


class Model(NamedTuple):
    """Non-zero weights by ascending feature; the feature 2**FEATURE_BITS is the bias."""

    features: np.ndarray
    weights: np.ndarray

    def table(self) -> np.ndarray:
        full = np.zeros((1 << FEATURE_BITS) + 1, dtype=np.float32)
        full[self.features] = self.weights
        return full


def features(words: np.ndarray) -> np.ndarray:
    """The distinct hashed features of one text, with the bias last."""
    pairs = [words]
    for gap in (1, 2):
        if len(words) > gap:
            pairs.append(mix(words[:-gap] * np.uint64(2 * gap + 1) + words[gap:]))
    hashed = np.concatenate(pairs) >> np.uint64(64 - FEATURE_BITS)
    return np.append(np.unique(hashed), np.uint64(1 << FEATURE_BITS)).astype(np.int64)


def train_ftrl(rows: list[np.ndarray], labels: np.ndarray, settings: Ftrl = Ftrl(),
               epochs: int = EPOCHS) -> Model:
    """Follow the regularised leader through the rows, ``epochs`` times in a
    fixed shuffled order."""
    alpha, beta, l1, l2 = settings
    z = np.zeros((1 << FEATURE_BITS) + 1)
    n = np.zeros_like(z)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, pull / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            root = np.sqrt(n[at] + g * g)
            z[at] += g - (root - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    full = weights(slice(None))
    kept = np.flatnonzero(full)
    return Model(kept, full[kept].astype(np.float32))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, *, label: str = "toxic",
          rows: int = TRAINING_ROWS, settings: Ftrl = Ftrl(), epochs: int = EPOCHS) -> Model:
    """Train on at most ``rows`` labelled documents outside the held-out fold.

    The sample is the ``rows`` ids with the smallest hashes.  Labels of 0, 1 or
    null; rows without an id or label teach nothing; an id labelled twice
    counts as 1 if one of its labels does.  Without any label every document
    scores 0.5 or less.
    """
    small_batches(docs.sparkSession)
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()
                          & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most ``rows`` ids and labels are broadcast, and as many texts go to one task.
    sample = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
              .select("doc_id", "text", "label").repartition(1).sortWithinPartitions("doc_id"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, wanted = [], []
        for batch in batches:
            seen += [features(w).astype(np.int32) for w in word_hashes(batch["text"], NOT_LETTERS)]
            wanted += batch["label"].to_pylist()
        model = train_ftrl(seen, np.array(wanted, dtype=float), settings, epochs)
        yield pa.RecordBatch.from_arrays([pa.array(model.features), pa.array(model.weights)],
                                         ["feature", "weight"])

    found = sample.mapInArrow(learn, "feature bigint, weight float").toPandas()
    found = found.sort_values("feature")
    return Model(found["feature"].to_numpy(), found["weight"].to_numpy())


def score_column(spark: SparkSession, model: Model) -> Column:
    """Build the toxicity score (0 to 1) of a text column; null counts as empty."""
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    tables: list[np.ndarray] = []

    @F.pandas_udf("double")
    def score(texts):
        if not tables:
            tables.append(shared.value.table())
        raw = [tables[0][features(w)].sum(dtype=float)
               for w in word_hashes(pa.Array.from_pandas(texts, type=pa.string()),
                                      NOT_LETTERS)]
        return texts.__class__(1 / (1 + np.exp(-np.clip(np.array(raw, dtype=float), -35, 35))))

    return score


def score_toxicity(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add the score to all columns of ``docs``; a column of that name is replaced."""
    return docs.withColumn(name, score_column(docs.sparkSession, model)(F.col("text")))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Keep the documents scoring below ``threshold``, with their columns as they are."""
    return docs.where(score_column(docs.sparkSession, model)(F.col("text")) < threshold)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the table ``labels``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
