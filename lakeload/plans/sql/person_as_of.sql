-- Latest record per id updated at or before 2024-06-30T23:59:59Z.
SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary, updated_at, source_file FROM person_records WHERE updated_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, source_file DESC, firstName DESC NULLS LAST, middleName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST, ssn DESC NULLS LAST, salary DESC NULLS LAST) = 1
