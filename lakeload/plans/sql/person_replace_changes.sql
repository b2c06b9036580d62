-- Rows added and removed between the person snapshots at 2024-06-30 and 2024-07-31.
WITH a AS (
  SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary, updated_at, source_file FROM person_records WHERE updated_at <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, source_file DESC, firstName DESC NULLS LAST, middleName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST, ssn DESC NULLS LAST, salary DESC NULLS LAST) = 1
), b AS (
  SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary, updated_at, source_file FROM person_records WHERE updated_at <= TIMESTAMPTZ '2024-07-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, source_file DESC, firstName DESC NULLS LAST, middleName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST, ssn DESC NULLS LAST, salary DESC NULLS LAST) = 1
)
SELECT *, 'insert' AS _change_type FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
UNION ALL
SELECT *, 'delete' FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
