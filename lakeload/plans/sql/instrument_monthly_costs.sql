-- Monthly fees and dividend tax per instrument from the bank transactions.
WITH r AS (
  SELECT nullif(lower(trim(regexp_replace(nfc_normalize(Instrument_navn), '\s+', ' ', 'g'))), '') AS name,
         nullif(lower(trim(regexp_replace(nfc_normalize(Transaktionstype), '\s+', ' ', 'g'))), '') AS kind,
         CAST(date_trunc('month', CASE WHEN regexp_full_match(Opdateret_den, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                                      THEN TRY_STRPTIME(Opdateret_den, '%d-%m-%Y')::DATE END) AS DATE) AS month,
         CASE WHEN regexp_full_match(Total, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2}')
              THEN CAST(replace(replace(Total, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS amount
  FROM bank_txn_landing
)
SELECT sha256(name) AS stock_key, month,
       CAST(sum(amount) FILTER (WHERE kind = 'gebyr') AS DECIMAL(28,2)) AS fees,
       CAST(sum(amount) FILTER (WHERE kind = 'udbytteskat') AS DECIMAL(28,2)) AS dividend_tax,
       count(*) AS n_rows
FROM r WHERE name IS NOT NULL AND month IS NOT NULL AND kind IN ('gebyr', 'udbytteskat')
GROUP BY 1, 2
