"""Documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept; its result is stored and read again as the next one's
input.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import jaccard_join, packing, personal_data, substring_dedup, toxicity
from lakeload.session import materialize, new_work_dir, read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """Bring the character count in line with a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labels, calls toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, read_table(spark, tables_dir, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame,
                                tables_dir: str) -> DataFrame:
    """Keep the smallest id of every component of near-duplicate documents."""
    return jaccard_join.keep_one_per_component(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages out of a text that stand in an earlier one."""
    return _recounted(substring_dedup.remove_repeated_passages(docs))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets."""
    return _recounted(personal_data.redact_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise and pack into sequences of 1024 tokens; the ids are in ``ids``."""
    return packing.pack_documents(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    work = new_work_dir(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{work}/{k}")
    return docs
