"""Sinks: partitioned Parquet writes, raw payload landing, versioned tables,
checkpoint store and catalog registration."""
