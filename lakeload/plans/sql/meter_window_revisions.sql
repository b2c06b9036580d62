-- Readings changed between the first and the latest fetch of refetched windows.
WITH g AS (
  SELECT meter_id, window_start, count(DISTINCT fetched_at) AS n_fetches,
         min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
  FROM meter_series GROUP BY 1, 2 HAVING count(DISTINCT fetched_at) >= 2
), sel AS (
  SELECT DISTINCT s.* FROM meter_series s JOIN g USING (meter_id, window_start)
  WHERE s.fetched_at IN (g.first_fetched_at, g.last_fetched_at)
), flat AS (
  WITH t AS (
    SELECT meter_id, window_start, window_end, fetched_at, unnest(TimeSeries) AS ts,
           unnest(generate_series(0, len(TimeSeries) - 1)) AS ts_no
    FROM sel
  ), p AS (
    SELECT meter_id, window_start, fetched_at, ts_no, unnest(ts.Period) AS per,
           unnest(generate_series(0, len(ts.Period) - 1)) AS period_no
    FROM t
  ), pt AS (
    SELECT meter_id, window_start, fetched_at, ts_no, period_no, per.resolution AS resolution,
           per.timeInterval.start AS istart, unnest(per.Point) AS point,
           unnest(generate_series(0, len(per.Point) - 1)) AS point_no
    FROM p
  )
  SELECT meter_id, window_start, fetched_at, ts_no, period_no, point_no, resolution,
         TRY_CAST(point.position AS INTEGER) AS position,
         CAST(istart AS TIMESTAMPTZ) + to_minutes((TRY_CAST(point.position AS INTEGER) - 1)
           * CASE resolution WHEN 'PT1H' THEN 60 WHEN 'PT15M' THEN 15 END) AS reading_start,
         TRY_CAST(point.quantity AS DOUBLE) AS quantity, point.quantity AS quantity_text, point.quality AS quality
  FROM pt
)
, pos AS (
  SELECT meter_id, window_start, fetched_at, position, quantity_text, quality FROM flat
  QUALIFY row_number() OVER (PARTITION BY meter_id, window_start, fetched_at, position
                             ORDER BY ts_no DESC, period_no DESC, point_no DESC) = 1
), a AS (SELECT p.* FROM pos p JOIN g USING (meter_id, window_start) WHERE p.fetched_at = g.first_fetched_at),
   b AS (SELECT p.* FROM pos p JOIN g USING (meter_id, window_start) WHERE p.fetched_at = g.last_fetched_at),
   cmp AS (
  SELECT coalesce(a.meter_id, b.meter_id) AS meter_id, coalesce(a.window_start, b.window_start) AS window_start,
         a.position IS NOT NULL AND b.position IS NOT NULL
           AND (a.quantity_text IS DISTINCT FROM b.quantity_text
                OR a.quality IS DISTINCT FROM b.quality) AS changed,
         a.position IS NULL AS added, b.position IS NULL AS removed
  FROM a FULL JOIN b ON a.meter_id = b.meter_id AND a.window_start = b.window_start AND a.position = b.position
)
SELECT g.meter_id, g.window_start, g.n_fetches, g.first_fetched_at, g.last_fetched_at,
       CAST(count(*) FILTER (WHERE changed) AS INTEGER) AS n_changed,
       CAST(count(*) FILTER (WHERE added) AS INTEGER) AS n_added,
       CAST(count(*) FILTER (WHERE removed) AS INTEGER) AS n_removed
FROM g LEFT JOIN cmp USING (meter_id, window_start)
GROUP BY 1, 2, 3, 4, 5
