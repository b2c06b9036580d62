-- Bronze after appending the day windows before the first empty or failed one.
WITH days AS (
  SELECT CAST(d AS DATE) AS local_date,
         CAST(CAST(d AS DATE) AS TIMESTAMP) AT TIME ZONE 'Europe/Copenhagen' AS window_start
  FROM generate_series(DATE '2023-06-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)
), best AS (
  SELECT window_start, arg_max(request_id, (fetched_at, request_id)) AS request_id
  FROM consumption_pages WHERE status_code = 200 AND body IS NOT NULL GROUP BY 1
), resp AS (
  SELECT d.local_date, d.window_start, b.request_id,
         CASE WHEN json_valid(p.body) AND json_type(p.body, '$.records') = 'ARRAY'
              THEN json_array_length(p.body, '$.records') END AS n
  FROM days d LEFT JOIN best b USING (window_start) LEFT JOIN consumption_pages p ON p.request_id = b.request_id
), stop AS (SELECT min(local_date) AS s FROM resp WHERE request_id IS NULL OR coalesce(n, 0) = 0),
loaded AS (SELECT * FROM resp WHERE local_date < coalesce((SELECT s FROM stop), DATE '9999-12-31'))
, good AS (
  SELECT request_id, window_start, fetched_at,
         from_json(json_extract(body, '$.records'),
           '[{"HourUTC":"VARCHAR","HourDK":"VARCHAR","DK19Code":"VARCHAR","DK19Title":"VARCHAR","DK36Code":"VARCHAR","DK36Title":"VARCHAR","ConsumptionkWh":"DOUBLE"}]') AS recs
  FROM consumption_pages
  WHERE request_id IN (SELECT request_id FROM loaded) AND status_code = 200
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
)
SELECT HourUTC, HourDK, DK19Code, DK19Title, DK36Code, DK36Title, ConsumptionkWh FROM records
