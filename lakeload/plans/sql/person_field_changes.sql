-- Fields that each later daily commit changed for a person.
WITH d AS (
  SELECT *, make_date(CAST(regexp_extract(source_file, 'year=([0-9]{4})', 1) AS INTEGER), CAST(regexp_extract(source_file, 'month=([0-9]{1,2})', 1) AS INTEGER), CAST(regexp_extract(source_file, 'day=([0-9]{1,2})', 1) AS INTEGER)) AS landing_day FROM person_records
), b AS (
  SELECT * FROM d
  QUALIFY row_number() OVER (PARTITION BY id, landing_day ORDER BY updated_at DESC, source_file DESC, firstName DESC NULLS LAST, middleName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST, birthDate DESC NULLS LAST, ssn DESC NULLS LAST, salary DESC NULLS LAST) = 1
), v AS (
  SELECT *, dense_rank() OVER (ORDER BY landing_day) AS ver FROM b
), l AS (
  SELECT *, lag(ver) OVER w AS pver, lag(firstName) OVER w AS p1, lag(middleName) OVER w AS p2,
         lag(lastName) OVER w AS p3, lag(gender) OVER w AS p4, lag(birthDate) OVER w AS p5,
         lag(ssn) OVER w AS p6, lag(salary) OVER w AS p7
  FROM v WINDOW w AS (PARTITION BY id ORDER BY ver)
)
-- Two commits of one person always differ in source_file, which names the day.
SELECT id, CAST(ver AS BIGINT) AS _commit_version,
       CAST(landing_day + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS _commit_timestamp,
       list_filter([CASE WHEN firstName IS DISTINCT FROM p1 THEN 'firstName' END,
                    CASE WHEN middleName IS DISTINCT FROM p2 THEN 'middleName' END,
                    CASE WHEN lastName IS DISTINCT FROM p3 THEN 'lastName' END,
                    CASE WHEN gender IS DISTINCT FROM p4 THEN 'gender' END,
                    CASE WHEN birthDate IS DISTINCT FROM p5 THEN 'birthDate' END,
                    CASE WHEN ssn IS DISTINCT FROM p6 THEN 'ssn' END,
                    CASE WHEN salary IS DISTINCT FROM p7 THEN 'salary' END],
                   lambda x: x IS NOT NULL) AS changed_fields
FROM l WHERE pver IS NOT NULL
