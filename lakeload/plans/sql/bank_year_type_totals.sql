-- Count and money total per generated transaction year and raw transaction type.
SELECT CAST(year(CASE WHEN regexp_full_match(Opdateret_den, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_STRPTIME(Opdateret_den, '%d-%m-%Y')::DATE END) AS INTEGER) AS year, Transaktionstype, count(*) AS n_rows,
       CAST(sum(CASE WHEN regexp_full_match(Total, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2}') THEN CAST(replace(replace(Total, '.', ''), ',', '.') AS DECIMAL(18,2)) END) AS DECIMAL(28,2)) AS total
FROM bank_txn_landing GROUP BY 1, 2
