-- Merge of the last landing day into the table loaded through the day before.
WITH r AS (SELECT *, make_date(CAST(regexp_extract(source_file, 'year=([0-9]{4})', 1) AS INTEGER), CAST(regexp_extract(source_file, 'month=([0-9]{1,2})', 1) AS INTEGER), CAST(regexp_extract(source_file, 'day=([0-9]{1,2})', 1) AS INTEGER)) AS landing_day FROM person_records),
d AS (SELECT max(landing_day) AS d1 FROM r),
t AS (
  SELECT * FROM r WHERE landing_day <= (SELECT d1 - 1 FROM d)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landing_day DESC, updated_at DESC, source_file DESC, firstName DESC NULLS LAST, middleName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST, ssn DESC NULLS LAST, salary DESC NULLS LAST) = 1
), s AS (
  SELECT * FROM r WHERE landing_day = (SELECT d1 FROM d)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, source_file DESC, firstName DESC NULLS LAST, middleName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST, ssn DESC NULLS LAST, salary DESC NULLS LAST) = 1
)
SELECT s.id, s.firstName, s.middleName, s.lastName, s.gender, s.birthDate, s.ssn, s.salary, s.updated_at,
       s.source_file, CASE WHEN t.id IS NULL THEN 'insert' ELSE 'update' END AS merge_action
FROM s LEFT JOIN t ON s.id = t.id
UNION ALL
SELECT t.id, t.firstName, t.middleName, t.lastName, t.gender, t.birthDate, t.ssn, t.salary, t.updated_at,
       t.source_file, 'keep'
FROM t WHERE t.id NOT IN (SELECT id FROM s)
