-- Daily meter totals before and after each load that changed them.
WITH resp AS (
  SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS load_date FROM meter_series
), versions AS (
  SELECT * FROM resp
  QUALIFY row_number() OVER (PARTITION BY meter_id, window_start, load_date ORDER BY fetched_at DESC) = 1
), valid AS (
  SELECT *, lead(load_date) OVER (PARTITION BY meter_id, window_start ORDER BY load_date) AS until_date
  FROM versions
), t AS (
  SELECT meter_id, window_start, load_date, until_date, unnest(TimeSeries) AS ts,
         unnest(generate_series(0, len(TimeSeries) - 1)) AS ts_no
  FROM valid
), p AS (
  SELECT * EXCLUDE (ts), unnest(ts.Period) AS per,
         unnest(generate_series(0, len(ts.Period) - 1)) AS period_no
  FROM t
), pt AS (
  SELECT * EXCLUDE (per), per.resolution AS resolution, per.timeInterval.start AS istart,
         unnest(per.Point) AS point, unnest(generate_series(0, len(per.Point) - 1)) AS point_no
  FROM p
), readings AS (
  SELECT *, CAST(istart AS TIMESTAMPTZ) + to_minutes((TRY_CAST(point.position AS INTEGER) - 1)
              * CASE resolution WHEN 'PT1H' THEN 60 WHEN 'PT15M' THEN 15 END) AS reading_start
  FROM pt
  QUALIFY row_number() OVER (PARTITION BY meter_id, window_start, load_date, reading_start
                             ORDER BY ts_no DESC, period_no DESC, point_no DESC) = 1
), shares AS (
  SELECT meter_id, load_date, until_date,
         CAST(timezone('Europe/Copenhagen', reading_start) AS DATE) AS local_date,
         sum(TRY_CAST(point.quantity AS DECIMAL(18, 3))) AS kwh
  FROM readings WHERE reading_start IS NOT NULL GROUP BY ALL
), touched AS (
  SELECT meter_id, local_date, load_date FROM shares
  UNION SELECT meter_id, local_date, until_date FROM shares WHERE until_date IS NOT NULL
), totals AS (
  SELECT e.load_date, e.meter_id, e.local_date, sum(s.kwh) AS new_kwh
  FROM touched e LEFT JOIN shares s
    ON s.meter_id = e.meter_id AND s.local_date = e.local_date AND s.load_date <= e.load_date
   AND (s.until_date IS NULL OR s.until_date > e.load_date)
  GROUP BY ALL
), steps AS (
  SELECT *, lag(new_kwh) OVER (PARTITION BY meter_id, local_date ORDER BY load_date) AS old_kwh
  FROM totals
)
SELECT load_date, meter_id, local_date, CAST(old_kwh AS DECIMAL(18, 3)) AS old_kwh,
       CAST(new_kwh AS DECIMAL(18, 3)) AS new_kwh
FROM steps WHERE old_kwh IS DISTINCT FROM new_kwh
