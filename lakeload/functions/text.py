"""Unicode-aware text keys for names that arrive in many spellings.

Spark has no Unicode normalisation function, so NFC runs in a vectorised
pandas UDF.  Names repeat heavily (an instrument or a transaction type
appears on millions of rows), so the UDF is applied to the *distinct* raw
values only and the result is joined back: Python sees each spelling once,
and the join is a broadcast whenever adaptive execution measures the
dictionary as small.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nfc_trimmed(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC").str.strip()


def _text_key(s: pd.Series) -> pd.Series:
    out = s.str.normalize("NFC").str.split().str.join(" ").str.lower()
    return out.where(out.str.len() > 0, None)


_UDFS: dict = {}


def _udf(fn):
    if fn not in _UDFS:
        _UDFS[fn] = F.pandas_udf(fn, "string")
    return _UDFS[fn]


def nfc_trimmed(c: Column) -> Column:
    """Unicode NFC form with edge white space removed."""
    return _udf(_nfc_trimmed)(c)


def text_key(c: Column) -> Column:
    """Comparison key: NFC, trimmed, inner white space runs collapsed to one
    space, lower-cased; NULL for null or blank input."""
    return _udf(_text_key)(c)


def hashed(c: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(c, 256)


def key_dictionary(df: DataFrame, column: str, *, with_spelling: bool = False
                   ) -> DataFrame:
    """Distinct non-null values of ``column`` with their text key and hash.

    Columns: ``column``, ``<column>__key``, ``<column>__hash`` and, when
    ``with_spelling``, ``<column>__spelling`` (the trimmed NFC form).
    """
    raw = df.select(column).where(F.col(column).isNotNull()).distinct()
    key = text_key(F.col(column))
    cols = [F.col(column), key.alias(f"{column}__key")]
    if with_spelling:
        cols.append(nfc_trimmed(F.col(column)).alias(f"{column}__spelling"))
    out = raw.select(*cols)
    return out.withColumn(f"{column}__hash", hashed(F.col(f"{column}__key")))


def key_dictionaries(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values of several columns in one pass, with their
    text key and hash: columns ``column``, ``value``, ``key``, ``hash``."""
    parts = []
    for c in columns:
        parts += [F.lit(c), F.col(c)]
    pairs = (df.select(F.stack(F.lit(len(columns)), *parts).alias("column", "value"))
             .where(F.col("value").isNotNull()).distinct())
    keyed = pairs.select("column", "value", text_key(F.col("value")).alias("key"))
    return keyed.withColumn("hash", hashed(F.col("key")))


def with_text_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<c>__key`` and ``<c>__hash`` for each column by dictionary join."""
    for c in columns:
        df = df.join(key_dictionary(df, c), on=c, how="left")
    return df
