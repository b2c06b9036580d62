"""Merge the small files that frequent loads leave in a partitioned table.

The table is read through the catalog, which knows the folder of each partition.
Merged files are written to new folders and compared with the old rows; then the
catalog is pointed at them, one partition at a time.  A run that stops early leaves
every partition whole, in its old or its new folder.  Old folders stay for queries
that are still reading them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.session import materialize, new_work_dir

TARGET_BYTES = 128 << 20


class ChangedRowsError(RuntimeError):
    """Merged files do not hold the rows of the files they were made from."""


def partition_files(table: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Number of files, their bytes and rows per partition; reads no data columns."""
    files = table.select(*partition_by, F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_size").alias("size"))
    return (files.groupBy(*partition_by, "file").agg(F.max("size").alias("size"),
                                                     F.count(F.lit(1)).alias("rows"))
            .groupBy(*partition_by).agg(F.count("file").alias("n_files"),
                                        F.sum("size").alias("bytes"), F.sum("rows").alias("n_rows")))


def _digest(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Per partition a number that equal rows, equally often, give in any order."""
    values = [F.struct(F.lit(k), c) for k, c in enumerate(rows.columns)]
    return rows.groupBy(*partition_by).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*values).cast("decimal(38,0)")).alias("sum"))


def _quoted(text: str) -> str:
    """An SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def compact_table(spark: SparkSession, name: str, folder: str, partition_by: Sequence[str],
                  target_bytes: int = TARGET_BYTES) -> int:
    """Merge the files of every partition of the catalog table ``name`` that has more
    than its size in units of ``target_bytes`` calls for; new files go below ``folder``.

    Merged files are often smaller than the sum of the old ones, so the sizes are
    looked at again until nothing is left to merge, and a second run rewrites nothing.
    Rows without a partition value stay where they are.  Returns the number of
    partitions rewritten.
    """
    rewritten, keys = 0, list(partition_by)
    while True:
        filled = " and ".join(f"`{k}` is not null" for k in keys)
        planned = F.ceil(F.col("bytes") / target_bytes)
        plan = materialize(partition_files(spark.table(name), keys).where(filled)
                           .withColumn("planned", planned).where("n_files > planned"),
                           new_work_dir(spark, "compaction-plan"))
        # One row per partition to merge, as many as the catalog calls below.
        todo = plan.select(*keys, "planned").collect()
        if not todo:
            return rewritten
        n_files, first = 0, []
        for row in todo:
            first.append((*row, n_files))
            n_files += row["planned"]
        slots = spark.createDataFrame(first, plan.select(*keys, "planned", F.lit(0).cast("bigint")
                                                         .alias("first")).schema)
        table = spark.table(name)
        place = F.pmod(F.xxhash64("_metadata.file_path") + F.col("_metadata.row_index"),
                       F.col("planned"))
        # One row per partition: no table row has to move to meet its slots.
        slots = F.broadcast(slots)
        rows = (table.select("*", "_metadata").join(slots, keys)
                .withColumn("slot", (F.col("first") + place).cast("int")))
        target = f"{folder}/merged-{uuid.uuid4().hex[:12]}"
        # One task per new file.
        (rows.repartitionById(n_files, "slot").select(*table.columns)
         .write.partitionBy(*keys).parquet(target))

        merged = spark.read.schema(table.schema).parquet(target)
        old, new = (materialize(_digest(rows.select(*table.columns), keys),
                                new_work_dir(spark, "compaction-digests"))
                    for rows in (table.join(F.broadcast(slots.select(*keys)), keys, "left_semi"),
                                 merged))
        if not old.exceptAll(new).isEmpty() or not new.exceptAll(old).isEmpty():
            raise ChangedRowsError(f"merged files of {name} differ from the old ones")
        places = merged.groupBy(*keys).agg(
            F.min("_metadata.file_path").alias("file"))
        for row in places.collect():
            spec = ", ".join(f"`{k}`={_quoted(str(row[k]))}" for k in keys)
            # File paths come as URIs, locations are plain paths.
            place = unquote(row["file"].rsplit("/", 1)[0])
            spark.sql(f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {_quoted(place)}")
        rewritten += len(todo)
