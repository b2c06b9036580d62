-- Person change rows committed after 2024-01-01 and through 2024-03-31.
WITH b AS (
  SELECT *, make_date(CAST(regexp_extract(source_file, 'year=([0-9]{4})', 1) AS INTEGER), CAST(regexp_extract(source_file, 'month=([0-9]{1,2})', 1) AS INTEGER), CAST(regexp_extract(source_file, 'day=([0-9]{1,2})', 1) AS INTEGER)) AS landing_day FROM person_records
  QUALIFY row_number() OVER (PARTITION BY id, make_date(CAST(regexp_extract(source_file, 'year=([0-9]{4})', 1) AS INTEGER), CAST(regexp_extract(source_file, 'month=([0-9]{1,2})', 1) AS INTEGER), CAST(regexp_extract(source_file, 'day=([0-9]{1,2})', 1) AS INTEGER)) ORDER BY updated_at DESC, source_file DESC, firstName DESC NULLS LAST, middleName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST, ssn DESC NULLS LAST, salary DESC NULLS LAST) = 1
), v AS (
  SELECT *, dense_rank() OVER (ORDER BY landing_day) AS ver,
         CAST(landing_day + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS ts
  FROM b
), l AS (
  SELECT *, lag(ver) OVER w AS pver,
         lag(firstName) OVER w AS p_firstName, lag(middleName) OVER w AS p_middleName,
         lag(lastName) OVER w AS p_lastName, lag(gender) OVER w AS p_gender,
         lag(birthDate) OVER w AS p_birthDate, lag(ssn) OVER w AS p_ssn, lag(salary) OVER w AS p_salary,
         lag(updated_at) OVER w AS p_updated_at, lag(source_file) OVER w AS p_source_file
  FROM v WINDOW w AS (PARTITION BY id ORDER BY ver)
), feed AS (
  SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary, updated_at, source_file, 'insert' AS _change_type, CAST(ver AS BIGINT) AS _commit_version, ts AS _commit_timestamp
  FROM l WHERE pver IS NULL
  UNION ALL
  SELECT id, p_firstName, p_middleName, p_lastName, p_gender, p_birthDate, p_ssn, p_salary, p_updated_at,
         p_source_file, 'update_preimage', ver, ts
  FROM l WHERE pver IS NOT NULL AND (firstName, middleName, lastName, gender, birthDate, ssn, salary, updated_at, source_file)
        IS DISTINCT FROM (p_firstName, p_middleName, p_lastName, p_gender, p_birthDate, p_ssn, p_salary, p_updated_at, p_source_file)
  UNION ALL
  SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary, updated_at, source_file, 'update_postimage', ver, ts
  FROM l WHERE pver IS NOT NULL AND (firstName, middleName, lastName, gender, birthDate, ssn, salary, updated_at, source_file)
        IS DISTINCT FROM (p_firstName, p_middleName, p_lastName, p_gender, p_birthDate, p_ssn, p_salary, p_updated_at, p_source_file)
)
SELECT * FROM feed
WHERE _commit_timestamp > TIMESTAMPTZ '2024-01-01 00:00:00+00' AND _commit_timestamp <= TIMESTAMPTZ '2024-03-31 00:00:00+00'
