-- Cleaned silver persons from all landing days from 2023-12-01 on.
WITH d AS (
  SELECT *, make_date(CAST(regexp_extract(source_file, 'year=([0-9]{4})', 1) AS INTEGER), CAST(regexp_extract(source_file, 'month=([0-9]{1,2})', 1) AS INTEGER), CAST(regexp_extract(source_file, 'day=([0-9]{1,2})', 1) AS INTEGER)) AS landing_day FROM person_records
), last AS (
  SELECT * FROM d WHERE landing_day >= DATE '2023-12-01'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landing_day DESC, updated_at DESC, source_file DESC, firstName DESC NULLS LAST, middleName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST, ssn DESC NULLS LAST, salary DESC NULLS LAST) = 1
)
SELECT id, nullif(trim(firstName, ' '), '') AS firstName, nullif(trim(middleName, ' '), '') AS middleName,
       nullif(trim(lastName, ' '), '') AS lastName, upper(gender) AS gender,
       CASE WHEN regexp_full_match(birthDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(birthDate, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(birthDate, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_STRPTIME(birthDate, '%d-%m-%Y')::DATE
       END AS birth_date, ssn, salary, updated_at, source_file
FROM last
