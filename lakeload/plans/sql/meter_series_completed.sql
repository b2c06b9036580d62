-- Gapless hourly series per meter; missing hours from the nearest known ones at the same local hour.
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
), hourly AS (
  SELECT meter_id, date_trunc('hour', reading_start) AS hour_start,
         count(quantity) FILTER (resolution = 'PT1H') AS n60, sum(quantity) FILTER (resolution = 'PT1H') AS s60,
         count(quantity) FILTER (resolution = 'PT15M') AS n15, sum(quantity) FILTER (resolution = 'PT15M') AS s15
  FROM cur GROUP BY 1, 2
), known AS (
  SELECT meter_id, hour_start, hour(timezone('Europe/Copenhagen', hour_start)) AS h,
         CASE WHEN n60 = 1 THEN s60 ELSE s15 END AS kwh
  FROM hourly WHERE n60 = 1 OR n15 = 4
), spans AS (
  SELECT meter_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM known GROUP BY meter_id
), grid AS (
  SELECT *, hour(timezone('Europe/Copenhagen', hour_start)) AS h FROM spans
), near AS (
  SELECT g.meter_id, g.hour_start, b.kwh AS before, a.kwh AS after
  FROM grid g
  ASOF LEFT JOIN known b ON b.meter_id = g.meter_id AND b.h = g.h AND g.hour_start > b.hour_start
  ASOF LEFT JOIN known a ON a.meter_id = g.meter_id AND a.h = g.h AND g.hour_start < a.hour_start
)
SELECT n.meter_id, n.hour_start,
       coalesce(k.kwh, (n.before + n.after) / 2, n.before, n.after) AS kwh, k.kwh IS NULL AS is_estimated
FROM near n LEFT JOIN known k USING (meter_id, hour_start)
