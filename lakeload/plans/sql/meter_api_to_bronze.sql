-- Bronze meter readings per account: windows up to the first that did not land.
WITH answers AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, window_start ORDER BY attempt, request_id) AS n
  FROM meter_responses
), decided AS (  -- the answer that ends the requests for a window
  SELECT account_id, window_start, arg_min(request_id, n) AS request_id,
         arg_min(status_code = 200 AND coalesce(json_type(TRY_CAST(body AS JSON), '$.result') = 'ARRAY', false), n) AS landed
  FROM answers WHERE n <= 3 AND status_code NOT IN (429, 503)
  GROUP BY ALL
), windows AS (
  SELECT w.account_id, w.window_start, d.request_id,
         bool_and(coalesce(d.landed, false)) OVER (PARTITION BY w.account_id ORDER BY w.window_start) AS landed
  FROM (SELECT DISTINCT account_id, window_start FROM meter_responses) w
  LEFT JOIN decided d USING (account_id, window_start)
), result AS (
  SELECT account_id, window_start, request_id,
         unnest(from_json(json_extract(body, '$.result'), '[{"mRID":"VARCHAR","TimeSeries":[{"Period":[{"resolution":"VARCHAR","timeInterval":{"start":"VARCHAR"},"Point":[{"position":"VARCHAR","quantity":"VARCHAR","quality":"VARCHAR"}]}]}]}]')) AS m
  FROM windows JOIN meter_responses USING (account_id, window_start, request_id) WHERE landed
), numbered AS (
  SELECT *, row_number() OVER () AS m_no FROM result
), series AS (
  SELECT * EXCLUDE m, m.mRID AS meter_id, unnest(m.TimeSeries) AS ts,
         unnest(generate_series(1, len(m.TimeSeries))) AS ts_no FROM numbered
), periods AS (
  SELECT * EXCLUDE ts, unnest(ts.Period) AS p, unnest(generate_series(1, len(ts.Period))) AS p_no FROM series
), points AS (
  SELECT * EXCLUDE p, p.resolution AS resolution, p.timeInterval.start AS istart, unnest(p.Point) AS pt,
         unnest(generate_series(1, len(p.Point))) AS pt_no FROM periods
), readings AS (
  SELECT *, CAST(istart AS TIMESTAMPTZ) + to_minutes((TRY_CAST(pt.position AS INTEGER) - 1)
           * CASE resolution WHEN 'PT1H' THEN 60 WHEN 'PT15M' THEN 15 END) AS reading_start
  FROM points
)
SELECT account_id, meter_id, reading_start, TRY_CAST(pt.quantity AS DOUBLE) AS quantity,
       pt.quality AS quality, request_id
FROM readings
QUALIFY row_number() OVER (PARTITION BY account_id, meter_id, reading_start
                           ORDER BY window_start DESC, m_no DESC, ts_no DESC, p_no DESC, pt_no DESC) = 1
