"""Structured Streaming loads: landed files drained with availableNow triggers."""
