-- Record code pairs missing from, or contradicting, the industry code list.
WITH good AS (
  SELECT request_id, window_start, fetched_at,
         from_json(json_extract(body, '$.records'),
           '[{"HourUTC":"VARCHAR","HourDK":"VARCHAR","DK19Code":"VARCHAR","DK19Title":"VARCHAR","DK36Code":"VARCHAR","DK36Title":"VARCHAR","ConsumptionkWh":"DOUBLE"}]') AS recs
  FROM consumption_pages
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
)
, pairs AS (SELECT DK36Code, DK19Code, count(*) AS n_records FROM records GROUP BY 1, 2)
SELECT p.DK36Code, p.DK19Code,
       CASE WHEN c.DK36Code IS NULL THEN 'unknown_code' ELSE 'wrong_group' END AS issue,
       c.DK19Code AS expected_DK19Code, p.n_records
FROM pairs p LEFT JOIN industry_codes c ON p.DK36Code = c.DK36Code
WHERE c.DK36Code IS NULL OR p.DK19Code IS DISTINCT FROM c.DK19Code
