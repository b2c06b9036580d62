-- Daily consumption of each meter with all its sub-meters.
WITH cur_resp AS (
  SELECT * FROM meter_series
  QUALIFY row_number() OVER (PARTITION BY meter_id, window_start ORDER BY fetched_at DESC) = 1
), flat AS (
  WITH t AS (
    SELECT meter_id, window_start, window_end, fetched_at, unnest(TimeSeries) AS ts,
           unnest(generate_series(0, len(TimeSeries) - 1)) AS ts_no
    FROM cur_resp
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
), cur AS (
  SELECT * FROM flat
  QUALIFY row_number() OVER (PARTITION BY meter_id, window_start, reading_start
                             ORDER BY ts_no DESC, period_no DESC, point_no DESC) = 1
), daily AS (
  SELECT meter_id, CAST(timezone('Europe/Copenhagen', reading_start) AS DATE) AS local_date,
         sum(quantity) AS kwh
  FROM cur GROUP BY 1, 2
)
, edges AS (
  SELECT DISTINCT c.parent_meter_id AS ancestor, c.meter_id AS descendant
  FROM metering_points c
  WHERE c.parent_meter_id IN (SELECT meter_id FROM metering_points) AND c.parent_meter_id <> c.meter_id
), pairs AS (
  SELECT DISTINCT ancestor, descendant FROM (
    WITH RECURSIVE r(ancestor, descendant) USING KEY (ancestor, descendant) AS (
      SELECT ancestor, descendant FROM edges
      UNION
      SELECT r.ancestor, e.descendant FROM r JOIN edges e ON r.descendant = e.ancestor
    ) SELECT * FROM r) WHERE ancestor <> descendant
), nd AS (SELECT ancestor AS meter_id, count(*) AS n FROM pairs GROUP BY 1),
parts AS (
  SELECT d.meter_id, d.local_date, d.kwh AS own, d.kwh AS part FROM daily d
  WHERE d.meter_id IN (SELECT meter_id FROM metering_points)
  UNION ALL
  SELECT p.ancestor, d.local_date, NULL, d.kwh FROM pairs p JOIN daily d ON d.meter_id = p.descendant
)
SELECT meter_id, local_date, max(own) AS own_kwh, sum(part) AS total_kwh,
       CAST(coalesce(max(nd.n), 0) AS INTEGER) AS n_descendants
FROM parts LEFT JOIN nd USING (meter_id)
GROUP BY 1, 2
