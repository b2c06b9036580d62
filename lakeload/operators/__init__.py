"""Table-level operators: latest per key, upsert, merge, change capture,
rollups, hierarchy totals and profiles."""
