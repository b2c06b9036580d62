"""Table profiles: per-column counts, extremes and numeric summaries.

Each table is profiled in one aggregate pass over all its columns, and the
wide result row is unpivoted to one row per column with ``stack``.  The
exact profile uses ``count(DISTINCT)`` and exact medians; the approximate
profile swaps in HyperLogLog++ and Greenwald-Khanna sketches, whose
partial states merge map-side and keep memory per column constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from lakeload.operators.quantile import exact_median

_INTEGRAL = (IntegerType, LongType)


def _is_integral(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, _INTEGRAL)


def _unpivot(wide: DataFrame, columns: list[str], fields: list[tuple[str, str]],
             names: list[str], carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per column from a one-row aggregate; absent fields are nulls
    of the given type; ``carry`` columns are repeated on every row."""
    parts = []
    for i, c in enumerate(columns):
        parts.append(F.lit(c))
        for prefix, dtype in fields:
            name = f"{prefix}{i}"
            parts.append(F.col(name) if name in wide.columns else F.lit(None).cast(dtype))
    return wide.select(*carry, F.stack(F.lit(len(columns)), *parts).alias("column_name", *names))


def exact_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, distinct values, min and max (as text) of every column,
    with mean, sample deviation and median for int and bigint columns.

    Plain statistics, distinct counts and medians are separate plans: mixing
    distinct and percentile aggregates in one plan forces the slow sort-based
    path for all of them.  Medians are exact and distributed
    (:func:`exact_median`), so no task holds a whole column.
    """
    cols = df.columns
    nums = [i for i, c in enumerate(cols) if _is_integral(df, c)]
    plain = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        plain += [F.count(c).alias(f"nn{i}"), F.min(c).cast("string").alias(f"mi{i}"),
                  F.max(c).cast("string").alias(f"ma{i}")]
    for i in nums:
        plain += [F.avg(cols[i]).alias(f"me{i}"), F.stddev_samp(cols[i]).alias(f"sd{i}")]
    base = _unpivot(df.agg(*plain), cols, [("nn", "bigint"), ("mi", "string"), ("ma", "string"),
                                           ("me", "double"), ("sd", "double")],
                    ["nn", "min_value", "max_value", "mean", "stddev"], carry=("__rows",))
    distinct = _unpivot(df.agg(*[F.count_distinct(c).alias(f"nd{i}") for i, c in enumerate(cols)]),
                        cols, [("nd", "bigint")], ["n_distinct"])
    if nums:
        parts = []
        for i in nums:
            parts += [F.lit(cols[i]), F.col(cols[i]).cast("bigint")]
        long = df.select(F.stack(F.lit(len(nums)), *parts).alias("column_name", "__v"))
        medians = exact_median(long, ["column_name"], "__v")
    else:
        medians = df.sparkSession.createDataFrame([], "column_name string, median double")
    j = base.join(distinct, "column_name").join(medians, "column_name", "left")
    return j.select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("__rows").alias("n_rows"),
                    (F.col("__rows") - F.col("nn")).alias("n_nulls"),
                    "n_distinct", "min_value", "max_value", "mean", "stddev", "median")


def approx_profile(df: DataFrame, table_name: str, rsd: float = 0.01,
                   accuracy: int = 10_000) -> DataFrame:
    """Exact row count, approximate distinct count of every column and an
    approximate median of int and bigint columns.

    The table is unpivoted to (column, value) rows and each sketch runs once,
    grouped by column: one HyperLogLog++ and one quantile sketch per column
    in a single small aggregate (a wide one-row aggregate would generate
    code for every sketch's registers at once).  Values are compared through
    their text form, which is one-to-one for the profiled types.
    """
    cols = df.columns
    parts = []
    for c in cols:
        parts += [F.lit(c), F.col(c).cast("string")]
    long = df.select(F.stack(F.lit(len(cols)), *parts).alias("column_name", "value"))
    distinct = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_distinct"))
    nums = [c for c in cols if _is_integral(df, c)]
    if nums:
        nparts = []
        for c in nums:
            nparts += [F.lit(c), F.col(c).cast("bigint")]
        nlong = df.select(F.stack(F.lit(len(nums)), *nparts).alias("column_name", "v"))
        medians = nlong.groupBy("column_name").agg(
            F.percentile_approx("v", 0.5, accuracy).cast("double").alias("approx_median"))
    else:
        medians = df.sparkSession.createDataFrame([], "column_name string, approx_median double")
    out = distinct.join(medians, "column_name", "left")
    return out.select(F.lit(table_name).alias("table_name"), "column_name", "n_rows",
                      "approx_distinct", "approx_median")
