-- Versioned person history with validity intervals.
WITH v AS (
  SELECT * FROM person_records
  QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY updated_at DESC, source_file DESC, firstName DESC NULLS LAST, middleName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST, ssn DESC NULLS LAST, salary DESC NULLS LAST) = 1
)
SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary, source_file,
       updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current
FROM v
