-- Current checkpoint per triple, with a default for ('person', 'person', 'gold').
WITH asked AS (
  SELECT DISTINCT FromDatasetName, ToDatasetName, ToLayer FROM load_checkpoints
  UNION SELECT 'person', 'person', 'gold'
), cur AS (
  SELECT FromDatasetName, ToDatasetName, ToLayer, DeltaState, written_at FROM load_checkpoints
  QUALIFY row_number() OVER (PARTITION BY FromDatasetName, ToDatasetName, ToLayer
                             ORDER BY written_at DESC, DeltaState DESC) = 1
)
SELECT a.FromDatasetName, a.ToDatasetName, a.ToLayer,
       coalesce(c.DeltaState, TIMESTAMPTZ '2023-12-01 00:00:00+00') AS DeltaState,
       c.written_at AS last_written_at, c.written_at IS NULL AS is_default
FROM asked a LEFT JOIN cur c USING (FromDatasetName, ToDatasetName, ToLayer)
