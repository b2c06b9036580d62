"""Bank transaction exports: bronze rows, silver models and landing audits.

Landing holds one semicolon CSV per account and arrival day under
``year=/month=/day=`` folders; every data column arrives as text.  Bronze
keeps the six raw strings and adds lineage (``dwh_filename``), the load time
(``dwh_updated_timestamp``) and a generated ``year`` from the trade date.
Silver parses the text strictly and keys stocks and transaction types by the
SHA-256 of a normalised name, so no join is needed to relate them.

Names are normalised (Unicode NFC, trimmed, white space collapsed, lower
case) in Python, but only for distinct raw values after a JVM-side
pre-aggregation, so Python work grows with the number of spellings and not
with the number of rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.lineage import arrival_date, load_timestamp, trade_year
from lakeload.functions.parsing import (DANISH_AMOUNT, DANISH_COUNT, danish_amount,
                                        danish_count, strict_date)
from lakeload.functions.text import hashed, key_dictionaries, nfc_trimmed, text_key
from lakeload.session import materialize, new_work_dir, read_table, use_utc
from lakeload.sinks.tables import write_quarantine

DATA_COLUMNS = ["Status", "Instrument_navn", "Opdateret_den", "Transaktionstype", "Antal",
                "Total"]
BRONZE_COLUMNS = [*DATA_COLUMNS, "dwh_filename", "dwh_updated_timestamp", "year"]
LANDING_ROOT = "landing"
#: Greatest dictionary of names that is broadcast, and the size of a hash and
#: a row's overhead in it.
BROADCAST_BYTES, HASHED_ROW_BYTES = 128 << 20, 150


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "bank_txn_landing")


def bronze_rows(landing: DataFrame, run_time: dt.datetime | None = None,
                root: str = LANDING_ROOT) -> DataFrame:
    """Bronze columns of landed rows that carry their relative ``file_path``."""
    prefix = root.rstrip("/") + "/"
    name = F.when(F.col("file_path").startswith(prefix),
                  F.substring(F.col("file_path"), len(prefix) + 1, 1 << 20)
                  ).otherwise(F.col("file_path"))
    return landing.select(*DATA_COLUMNS, name.alias("dwh_filename"),
                          load_timestamp(run_time).alias("dwh_updated_timestamp"),
                          trade_year().alias("year"))


# ---------------------------------------------------------------- silver

def _named_dimension(bronze: DataFrame, column: str, extra_aggs: list
                     ) -> tuple[DataFrame, DataFrame]:
    """Per-raw-spelling aggregates with their key, and the most frequent
    spelling (ties to the smallest) of every key.

    Rows are first counted per raw spelling (map-side combined), then the
    few distinct spellings are normalised and regrouped by key.
    """
    per_raw = (bronze.where(F.col(column).isNotNull())
               .groupBy(column).agg(F.count(F.lit(1)).alias("n"), *extra_aggs))
    keyed = per_raw.select("*", text_key(F.col(column)).alias("__key"),
                           nfc_trimmed(F.col(column)).alias("__spelling"))
    keyed = keyed.where(F.col("__key").isNotNull())
    spellings = (keyed.groupBy("__key", "__spelling").agg(F.sum("n").alias("sn"))
                 .groupBy("__key")
                 .agg(F.min(F.struct(-F.col("sn"), F.col("__spelling"))).alias("best")))
    return keyed, spellings


def stock_of(bronze: DataFrame) -> DataFrame:
    """One row per instrument key with display name and trade-date span."""
    d = strict_date("Opdateret_den")
    keyed, spellings = _named_dimension(
        bronze, "Instrument_navn", [F.min(d).alias("d0"), F.max(d).alias("d1")])
    agg = keyed.groupBy("__key").agg(F.min("d0").alias("first_trade_date"),
                                     F.max("d1").alias("last_trade_date"),
                                     F.sum("n").alias("n_transactions"))
    j = agg.join(spellings, "__key")
    return j.select(hashed(F.col("__key")).alias("stock_key"),
                    F.col("best.__spelling").alias("instrument_name"),
                    "first_trade_date", "last_trade_date", "n_transactions")


def transaction_type_of(bronze: DataFrame) -> DataFrame:
    """One row per transaction-type key."""
    keyed, spellings = _named_dimension(bronze, "Transaktionstype", [])
    agg = keyed.groupBy("__key").agg(F.sum("n").alias("n_transactions"))
    j = agg.join(spellings, "__key")
    return j.select(hashed(F.col("__key")).alias("type_key"),
                    F.col("best.__spelling").alias("transaction_type"), "n_transactions")


def transactions_of(bronze: DataFrame) -> DataFrame:
    """Every bronze row typed, with stock and type hash keys."""
    names = ["Instrument_navn", "Transaktionstype", "Status"]
    # One scan builds all three dictionaries.  Each is broadcast if its own
    # size allows, so the transactions are not shuffled on a handful of types.
    dictionary = materialize(key_dictionaries(bronze, names),
                             new_work_dir(bronze.sparkSession, "name-keys"))
    size = F.sum(2 * F.octet_length("value") + HASHED_ROW_BYTES)
    sizes = dict(dictionary.groupBy("column").agg(size).collect())
    out = bronze
    for column in names:
        part = dictionary.where(F.col("column") == column).select(
            F.col("value").alias(column), F.col("key").alias(f"{column}__key"),
            F.col("hash").alias(f"{column}__hash"))
        small = sizes.get(column, 0) <= BROADCAST_BYTES
        out = out.join(F.broadcast(part) if small else part, column, "left")
    return out.select(
        F.col("Instrument_navn__hash").alias("stock_key"),
        F.col("Transaktionstype__hash").alias("type_key"),
        F.col("Status__key").alias("status"),
        strict_date("Opdateret_den").alias("trade_date"),
        danish_count("Antal").alias("quantity"),
        danish_amount("Total").alias("amount"),
        "dwh_filename")


def year_type_totals_of(bronze: DataFrame) -> DataFrame:
    """Count and money total per generated year and raw transaction type."""
    return (bronze.groupBy("year", "Transaktionstype")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(danish_amount("Total")).cast("decimal(28,2)").alias("total")))


def _type_is(*names: str) -> Column:
    return F.col("type_key").isin(*(hashlib.sha256(n.encode()).hexdigest() for n in names))


def running_position_of(bronze: DataFrame) -> DataFrame:
    """Running holding per instrument over trade dates (executed buys and sells)."""
    used = transactions_of(bronze).where(
        "status = 'udført' and stock_key is not null and trade_date is not null")
    sign = F.when(_type_is("køb"), 1).when(_type_is("salg"), -1).otherwise(0)
    daily = (used.groupBy("stock_key", "trade_date")
             .agg(F.sum(F.coalesce("quantity", F.lit(0)) * sign).cast("bigint")
                  .alias("net_quantity")))
    w = (Window.partitionBy("stock_key").orderBy("trade_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("position", F.sum("net_quantity").over(w).cast("bigint"))


def monthly_costs_of(bronze: DataFrame) -> DataFrame:
    """Fees and dividend tax per instrument and trade month.

    Costs are the Danish amounts of rows typed 'gebyr' (fee) or 'udbytteskat'
    (dividend tax) after normalisation; unreadable amounts are ignored.
    """
    costs = transactions_of(bronze).where(
        _type_is("gebyr", "udbytteskat") & F.col("stock_key").isNotNull()
        & F.col("trade_date").isNotNull())
    return (costs.groupBy("stock_key", F.trunc("trade_date", "month").alias("month"))
            .agg(F.sum(F.when(_type_is("gebyr"), F.col("amount")))
                 .cast("decimal(28,2)").alias("fees"),
                 F.sum(F.when(_type_is("udbytteskat"), F.col("amount")))
                 .cast("decimal(28,2)").alias("dividend_tax"),
                 F.count(F.lit(1)).alias("n_rows")))


def _gains_at_average_cost(days: pd.DataFrame) -> pd.DataFrame:
    """Follow one stock through its trade dates, buys before sales."""
    held, cost, sales = 0, 0.0, []
    for day in days.sort_values("trade_date").itertuples():
        held += day.bought
        cost += day.paid
        if day.sold:
            matched = min(day.sold, held)
            own = cost * matched / held if held else 0.0
            proceeds = day.received * matched / day.sold
            held -= matched
            cost = cost - own if held else 0.0
            sales.append((day.stock_key, day.trade_date, day.sold, matched, proceeds, own,
                          proceeds - own))
    return pd.DataFrame(sales, columns=["stock_key", "trade_date", "sold_quantity",
                                        "matched_quantity", "proceeds", "cost", "gain"])


def realized_gains_of(bronze: DataFrame) -> DataFrame:
    """Gain per instrument and sale date, at the average cost of the holding.

    Only executed trades with a readable date, a positive count and a readable
    amount are used.  What is sold beyond the holding has neither cost nor
    proceeds.  Trades are summed per day first, so a stock reaches its task with
    one row per trade date, however often it is traded.
    """
    trades = transactions_of(bronze).where(
        F.expr("status = 'udført' and stock_key is not null and trade_date is not null "
               "and quantity > 0 and amount is not null") & _type_is("køb", "salg"))

    def total(kind: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(_type_is(kind), value)), F.lit(0))

    worth = F.abs("amount")
    daily = trades.groupBy("stock_key", "trade_date").agg(
        total("køb", F.col("quantity")).alias("bought"),
        total("køb", worth).cast("double").alias("paid"),
        total("salg", F.col("quantity")).alias("sold"),
        total("salg", worth).cast("double").alias("received"))
    return daily.groupBy("stock_key").applyInPandas(
        _gains_at_average_cost,
        "stock_key string, trade_date date, sold_quantity bigint, matched_quantity bigint, "
        "proceeds double, cost double, gain double")


# ---------------------------------------------------------------- landing audits

def quarantine_of(landing: DataFrame) -> DataFrame:
    """Landed rows that break a validation rule, with every broken rule."""
    rules = [
        ("bad_date", strict_date("Opdateret_den").isNull()),
        ("bad_amount", ~F.coalesce(F.col("Total").rlike(DANISH_AMOUNT), F.lit(False))),
        ("bad_quantity", F.col("Antal").isNotNull() & (F.col("Antal") != "")
         & ~F.col("Antal").rlike(DANISH_COUNT)),
        ("no_instrument", F.col("Instrument_navn").isNull()
         | F.col("Instrument_navn").rlike(r"^\s*$")),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules]), lambda x: x.isNotNull())
    cols = ["file_path", "year", "month", "day", *DATA_COLUMNS]
    out = landing.select(*cols, reasons.alias("reasons"))
    return out.where(F.size("reasons") > 0)


def relanded_files_of(landing: DataFrame) -> DataFrame:
    """Files that are exact copies of another file in the same arrival folder.

    Each file gets an order-free fingerprint: its row count and two sums of
    independent 64-bit row hashes (the hashes see nulls and empty strings as
    different).  Files equal as multisets have equal fingerprints; the two
    128 bits of sums make a false match practically impossible.  Only one
    aggregate over the rows and one over the files are needed, with no pair
    of files ever compared directly.
    """
    cols = []
    for c in DATA_COLUMNS:
        cols += [F.coalesce(F.col(c), F.lit("")), F.col(c).isNull()]
    h1 = F.xxhash64(F.lit(17), *cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit(4099), *cols).cast("decimal(38,0)")
    folder = ["year", "month", "day"]
    files = (landing.groupBy(*folder, "file_path")
             .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2")))
    w = Window.partitionBy(*folder, "n_rows", "s1", "s2")
    tagged = files.withColumn("duplicate_of", F.min("file_path").over(w))
    return (tagged.where(F.col("file_path") != F.col("duplicate_of"))
            .select("file_path", "duplicate_of", "n_rows"))


def arrival_lateness_of(landing: DataFrame) -> DataFrame:
    """Per arrival day: dated, late, other-year and future-dated rows."""
    arrive = arrival_date()
    trade = strict_date("Opdateret_den")
    lag_days = F.datediff(arrive, trade)
    rows = landing.select(arrive.alias("arrival_date"), trade.alias("t"), lag_days.alias("lag"))
    return rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("t").alias("n_dated"),
        F.count(F.when(F.col("lag") > 1, 1)).alias("n_late"),
        F.count(F.when(F.year("t") != F.year("arrival_date"), 1)).alias("n_other_year"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("n_future"),
        F.max("lag").cast("int").alias("max_lag_days"))


def batch_counts_of(landing: DataFrame) -> DataFrame:
    """Rows and files per landing day partition."""
    return landing.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("file_path").alias("n_files"))


# ---------------------------------------------------------------- queries

def silver_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stock master data."""
    return stock_of(bronze_rows(_landing(spark, tables_dir)))


def silver_transaction_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver transaction-type dimension."""
    return transaction_type_of(bronze_rows(_landing(spark, tables_dir)))


def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver typed transactions."""
    return transactions_of(bronze_rows(_landing(spark, tables_dir)))


def year_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total per generated year and raw transaction type."""
    return year_type_totals_of(bronze_rows(_landing(spark, tables_dir)))


def running_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running holding per instrument and trade date."""
    return running_position_of(bronze_rows(_landing(spark, tables_dir)))


def monthly_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fees and dividend tax per instrument."""
    return monthly_costs_of(bronze_rows(_landing(spark, tables_dir)))


def landing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bank rows failing validation, written to a quarantine table."""
    path = f"{new_work_dir(spark, 'bank-quarantine')}/quarantine"
    return write_quarantine(quarantine_of(_landing(spark, tables_dir)), path)


def relanded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that duplicate another file of the same day."""
    return relanded_files_of(_landing(spark, tables_dir))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lateness of bank rows per arrival day."""
    return arrival_lateness_of(_landing(spark, tables_dir))


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and files per landing day."""
    return batch_counts_of(_landing(spark, tables_dir))


def realized_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Realized gain per instrument and sale date, at average cost."""
    return realized_gains_of(bronze_rows(_landing(spark, tables_dir)))
