-- Local days of 2023-06-01..2024-12-31 with no usable page.
WITH p AS (
  SELECT CAST(timezone('Europe/Copenhagen', window_start) AS DATE) AS local_date,
         timezone('Europe/Copenhagen', window_start) AS local_start,
         status_code,
         CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body, '$.records') = 'ARRAY'
              THEN json_array_length(body, '$.records') END AS n_rec
  FROM consumption_pages
), per_day AS (
  SELECT local_date, count(*) AS n_pages,
         count(*) FILTER (WHERE status_code <> 200) AS n_failed,
         count(*) FILTER (WHERE status_code = 200 AND n_rec = 0) AS n_empty,
         bool_or(coalesce(n_rec > 0, false)) AS usable
  FROM p WHERE CAST(local_start AS TIME) = TIME '00:00:00'
  GROUP BY 1
), days AS (
  SELECT CAST(d AS DATE) AS local_date
  FROM generate_series(DATE '2023-06-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
)
SELECT d.local_date, coalesce(n_pages, 0) AS n_pages, coalesce(n_failed, 0) AS n_failed,
       coalesce(n_empty, 0) AS n_empty
FROM days d LEFT JOIN per_day p USING (local_date)
WHERE NOT coalesce(usable, false)
