-- Latest successful response with a body per window, as landed in stage.
SELECT strftime(window_start, '%Y%m%d%H%M%S') AS window_key, window_start, window_end,
       CAST(CASE WHEN json_valid(body) AND json_type(body, '$.records') = 'ARRAY'
                 THEN json_array_length(body, '$.records') END AS INTEGER) AS n_records, body
FROM consumption_pages WHERE status_code = 200 AND body IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY fetched_at DESC, request_id DESC) = 1
