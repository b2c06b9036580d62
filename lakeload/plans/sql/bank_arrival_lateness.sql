-- Lateness of bank rows per arrival day.
WITH r AS (SELECT make_date(year, month, day) AS a, CASE WHEN regexp_full_match(Opdateret_den, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_STRPTIME(Opdateret_den, '%d-%m-%Y')::DATE END AS t FROM bank_txn_landing)
SELECT a AS arrival_date, count(*) AS n_rows, count(t) AS n_dated,
       count(*) FILTER (WHERE a - t > 1) AS n_late,
       count(*) FILTER (WHERE year(t) <> year(a)) AS n_other_year,
       count(*) FILTER (WHERE t > a) AS n_future,
       CAST(max(a - t) AS INTEGER) AS max_lag_days
FROM r GROUP BY 1
