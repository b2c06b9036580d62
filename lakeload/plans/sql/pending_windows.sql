-- Daily windows from each checkpoint state up to 2024-12-31.
WITH cur AS (
  SELECT FromDatasetName, ToDatasetName, ToLayer,
         arg_max(DeltaState, (written_at, DeltaState)) AS s
  FROM load_checkpoints GROUP BY 1, 2, 3
)
SELECT FromDatasetName, ToDatasetName, ToLayer, CAST(k AS INTEGER) AS window_no,
       s + to_days(CAST(k AS INTEGER)) AS window_start, s + to_days(CAST(k + 1 AS INTEGER)) AS window_end
FROM cur, generate_series(0, 1000) g(k)
WHERE s + to_days(CAST(k + 1 AS INTEGER)) <= TIMESTAMPTZ '2024-12-31 00:00:00+00'
