-- Checkpoint writes that moved a state backwards.
SELECT *, (epoch(previous_state) - epoch(DeltaState)) / 86400.0 AS back_days
FROM (
  SELECT FromDatasetName, ToDatasetName, ToLayer, written_at, DeltaState,
         lag(DeltaState) OVER (PARTITION BY FromDatasetName, ToDatasetName, ToLayer
                               ORDER BY written_at, DeltaState) AS previous_state
  FROM load_checkpoints)
WHERE DeltaState < previous_state
