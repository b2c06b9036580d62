-- Rows and files per landing day partition.
SELECT year, month, day, count(*) AS n_rows, count(DISTINCT file_path) AS n_files
FROM bank_txn_landing GROUP BY 1, 2, 3
