-- Group hours far from the median of the same local hour, weekends apart.
WITH good AS (
  SELECT request_id, window_start, fetched_at,
         from_json(json_extract(body, '$.records'),
           '[{"HourUTC":"VARCHAR","HourDK":"VARCHAR","DK19Code":"VARCHAR","DK19Title":"VARCHAR","DK36Code":"VARCHAR","DK36Title":"VARCHAR","ConsumptionkWh":"DOUBLE"}]') AS recs
  FROM consumption_history
  WHERE status_code = 200
    AND (CASE WHEN json_valid(body) THEN json_type(body, '$.records') END) = 'ARRAY'
), exploded AS (
  SELECT request_id, window_start, fetched_at,
         unnest(recs) AS r, unnest(generate_series(1, len(recs))) AS record_no
  FROM good
), records AS (
  SELECT request_id, CAST(record_no AS INTEGER) AS record_no, window_start, fetched_at,
         CAST(r.HourUTC || 'Z' AS TIMESTAMPTZ) AS HourUTC,
         CAST(r.HourDK AS TIMESTAMP) AS HourDK,
         r.DK19Code AS DK19Code, r.DK19Title AS DK19Title,
         r.DK36Code AS DK36Code, r.DK36Title AS DK36Title,
         r.ConsumptionkWh AS ConsumptionkWh
  FROM exploded
), latest AS (
  SELECT * FROM records
  QUALIFY row_number() OVER (PARTITION BY HourUTC, DK19Code, DK36Code
                             ORDER BY fetched_at DESC, request_id DESC, record_no DESC) = 1
), hours AS (
  SELECT DK19Code, HourUTC, CAST(sum(CAST(ConsumptionkWh AS DECIMAL(28,9))) AS DOUBLE) AS kwh,
         HourUTC AT TIME ZONE 'Europe/Copenhagen' AS local_time
  FROM latest GROUP BY 1, 2 HAVING count(*) = count(ConsumptionkWh)
), alike AS (
  SELECT *, hour(local_time) AS h, dayofweek(local_time) IN (0, 6) AS weekend FROM hours
), typical AS (
  SELECT *, median(kwh) OVER (PARTITION BY DK19Code, h, weekend) AS typical_kwh FROM alike
), spread AS (
  SELECT *, median(abs(kwh - typical_kwh)) OVER (PARTITION BY DK19Code, h, weekend) AS spread_kwh
  FROM typical
)
SELECT DK19Code, HourUTC, kwh, typical_kwh, spread_kwh
FROM spread WHERE abs(kwh - typical_kwh) > 5 * spread_kwh
