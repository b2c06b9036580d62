"""Sources: landing CSV and JSON scans, API response tables, change feeds."""
