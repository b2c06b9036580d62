-- Stocks keyed by the SHA-256 of the normalised instrument name.
WITH k AS (SELECT nullif(lower(trim(regexp_replace(nfc_normalize(Instrument_navn), '\s+', ' ', 'g'))), '') AS k, trim(nfc_normalize(Instrument_navn)) AS sp,
                  CASE WHEN regexp_full_match(Opdateret_den, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_STRPTIME(Opdateret_den, '%d-%m-%Y')::DATE END AS d FROM bank_txn_landing),
s AS (SELECT k, sp, count(*) AS n, min(d) AS d0, max(d) AS d1 FROM k WHERE k IS NOT NULL GROUP BY 1, 2)
SELECT sha256(k) AS stock_key, arg_min(sp, (-n, sp)) AS instrument_name, min(d0) AS first_trade_date,
       max(d1) AS last_trade_date, sum(n) AS n_transactions
FROM s GROUP BY k
