-- Change rows of upserting every non-empty successful response in fetch order.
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
, commits AS (
  SELECT request_id, fetched_at, row_number() OVER (ORDER BY fetched_at, request_id) AS ver
  FROM (SELECT DISTINCT request_id, fetched_at FROM records)
), per_page AS (
  SELECT r.*, c.ver FROM records r JOIN commits c USING (request_id)
  QUALIFY row_number() OVER (PARTITION BY r.request_id, HourUTC, DK19Code, DK36Code ORDER BY record_no DESC) = 1
), l AS (
  SELECT *, lag(ver) OVER w AS pver, lag(HourDK) OVER w AS p_HourDK, lag(DK19Title) OVER w AS p_DK19Title,
         lag(DK36Title) OVER w AS p_DK36Title, lag(ConsumptionkWh) OVER w AS p_kwh
  FROM per_page WINDOW w AS (PARTITION BY HourUTC, DK19Code, DK36Code ORDER BY ver)
)
SELECT HourUTC, HourDK, DK19Code, DK19Title, DK36Code, DK36Title, ConsumptionkWh, 'insert' AS _change_type,
       CAST(ver AS BIGINT) AS _commit_version, fetched_at AS _commit_timestamp FROM l WHERE pver IS NULL
UNION ALL
SELECT HourUTC, p_HourDK, DK19Code, p_DK19Title, DK36Code, p_DK36Title, p_kwh, 'update_preimage', ver, fetched_at
FROM l WHERE pver IS NOT NULL AND (HourDK, DK19Title, DK36Title, ConsumptionkWh) IS DISTINCT FROM (p_HourDK, p_DK19Title, p_DK36Title, p_kwh)
UNION ALL
SELECT HourUTC, HourDK, DK19Code, DK19Title, DK36Code, DK36Title, ConsumptionkWh, 'update_postimage', ver, fetched_at
FROM l WHERE pver IS NOT NULL AND (HourDK, DK19Title, DK36Title, ConsumptionkWh) IS DISTINCT FROM (p_HourDK, p_DK19Title, p_DK36Title, p_kwh)
