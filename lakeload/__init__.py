"""lakeload: incremental, checkpointed data-lake loading and analytics on Spark.

Landing data (CSV exports, JSON lines, API responses) moves through bronze and
silver tables with keyed upserts, merges, change feeds, lineage columns and
generated partition columns.  Every operation is a DataFrame, Spark SQL or
Structured Streaming plan over Parquet; only checkpoints and small summaries
ever reach the Spark driver.
"""

__version__ = "0.1.0"
