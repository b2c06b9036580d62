-- Outcome and record statistics of every API response page.
WITH p AS (
  SELECT *,
         CASE WHEN status_code = 200 AND json_valid(body) THEN json_type(body, '$.records') END = 'ARRAY' AS has_records,
         CASE WHEN status_code = 200 AND json_valid(body) AND json_type(body, '$.records') = 'ARRAY'
              THEN from_json(json_extract(body, '$.records'),
                   '[{"HourUTC":"VARCHAR","DK19Code":"VARCHAR","DK36Code":"VARCHAR","ConsumptionkWh":"DOUBLE"}]') END AS recs
  FROM consumption_pages
), o AS (
  SELECT *, CASE WHEN status_code <> 200 THEN 'error'
                 WHEN NOT coalesce(has_records, false) THEN 'bad_body'
                 WHEN len(recs) = 0 THEN 'empty' ELSE 'ok' END AS outcome
  FROM p
)
SELECT request_id, window_start, status_code, outcome,
       CAST(CASE WHEN outcome IN ('ok', 'empty') THEN len(recs) END AS INTEGER) AS n_records,
       CASE WHEN coalesce(has_records, false) THEN TRY_CAST(json_extract_string(body, '$.total') AS BIGINT) END AS declared_total,
       CAST(CASE WHEN outcome IN ('ok', 'empty')
                 THEN len(recs) - len(list_distinct(list_transform(recs, lambda r: {'h': r.HourUTC, 'a': r.DK19Code, 'b': r.DK36Code}))) END AS INTEGER) AS n_repeated_keys,
       CAST(CASE WHEN outcome IN ('ok', 'empty')
                 THEN len(list_filter(recs, lambda r: r.ConsumptionkWh IS NULL)) END AS INTEGER) AS n_null_kwh,
       CAST(CASE WHEN outcome IN ('ok', 'empty')
                 THEN len(list_distinct(list_transform(recs, lambda r: r.HourUTC))) END AS INTEGER) AS hours_covered,
       CAST((epoch(window_end) - epoch(window_start)) // 3600 AS INTEGER) AS expected_hours
FROM o
