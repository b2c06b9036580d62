-- Landing files that are exact copies of another file in the same folder.
WITH rows AS (
  SELECT year, month, day, file_path, Status, Instrument_navn, Opdateret_den, Transaktionstype, Antal, Total,
         count(*) AS c
  FROM bank_txn_landing GROUP BY ALL
), sig AS (
  SELECT year, month, day, file_path, sum(c) AS n_rows,
         list_sort(list(to_json([Status, Instrument_navn, Opdateret_den, Transaktionstype, Antal, Total, CAST(c AS VARCHAR)]))) AS s
  FROM rows GROUP BY 1, 2, 3, 4
)
SELECT file_path, min(file_path) OVER (PARTITION BY year, month, day, s) AS duplicate_of, n_rows
FROM sig
QUALIFY file_path <> min(file_path) OVER (PARTITION BY year, month, day, s)
