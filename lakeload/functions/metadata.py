"""Column metadata: annotations that keep earlier annotations nested inside."""

from __future__ import annotations

import copy
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame

NESTED_KEY = "source_meta_data"


def add_column_metadata(df: DataFrame, column: str, meta: Mapping) -> DataFrame:
    """Replace ``column``'s metadata with ``meta`` plus the previous metadata
    under ``source_meta_data`` ({} when there was none).  ``meta`` is copied,
    never changed."""
    previous = dict(df.schema[column].metadata or {})
    new = copy.deepcopy(dict(meta))
    new[NESTED_KEY] = previous
    return df.withMetadata(column, new)


def add_columns_metadata(df: DataFrame, metas: Mapping[str, Mapping]) -> DataFrame:
    """Annotate several columns in the given order."""
    for column, meta in metas.items():
        df = add_column_metadata(df, column, meta)
    return df


def column_metadata(df: DataFrame, column: str) -> dict:
    """A copy of ``column``'s metadata."""
    return copy.deepcopy(dict(df.schema[column].metadata or {}))


def table_metadata(df: DataFrame, format: str = "json") -> str:
    """The schema with all column metadata, exported as JSON."""
    if format != "json":
        raise ValueError(f"unsupported metadata export format {format!r}; only 'json'")
    return df.schema.json()


def metadata_rows(df: DataFrame) -> DataFrame:
    """One row per column in schema order: name, simple type, metadata JSON.

    Built from the schema only, so it is a tiny local relation."""
    rows = [(i, f.name, f.dataType.simpleString(), json.dumps(f.metadata or {}, sort_keys=True))
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, metadata_json string"
    ).drop("position")
