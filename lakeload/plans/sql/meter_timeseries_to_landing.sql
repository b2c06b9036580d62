-- Day windows of 2024-10-01..2024-12-31 with the meters and points of their latest responses.
WITH days AS (
  SELECT strftime(CAST(CAST(d AS DATE) AS TIMESTAMP) AT TIME ZONE 'Europe/Copenhagen', '%Y%m%d%H%M%S') AS window_key,
         CAST(CAST(d AS DATE) AS TIMESTAMP) AT TIME ZONE 'Europe/Copenhagen' AS window_start,
         CAST(CAST(d AS DATE) + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/Copenhagen' AS window_end
  FROM generate_series(DATE '2024-10-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
), cur AS (
  SELECT meter_id, window_start,
         len(flatten(list_transform(TimeSeries, lambda t: flatten(list_transform(t.Period, lambda p: p.Point))))) AS n
  FROM meter_series
  QUALIFY row_number() OVER (PARTITION BY meter_id, window_start ORDER BY fetched_at DESC) = 1
)
SELECT d.window_key, d.window_start, d.window_end, count(DISTINCT c.meter_id) AS n_meters,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_points
FROM days d LEFT JOIN cur c USING (window_start)
GROUP BY 1, 2, 3
