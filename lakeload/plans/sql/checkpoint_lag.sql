-- Checkpoint age against 2024-12-31 per triple.
SELECT FromDatasetName, ToDatasetName, ToLayer,
       arg_max(DeltaState, (written_at, DeltaState)) AS DeltaState, max(written_at) AS last_written_at,
       (epoch(TIMESTAMPTZ '2024-12-31 00:00:00+00') - epoch(arg_max(DeltaState, (written_at, DeltaState)))) / 86400.0 AS lag_days,
       count(*) AS n_writes
FROM load_checkpoints GROUP BY 1, 2, 3
