"""Column functions: strict parsers, local time, text keys, lineage, metadata."""
