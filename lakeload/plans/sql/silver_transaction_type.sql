-- Transaction types keyed by the SHA-256 of their normalised text.
WITH k AS (SELECT nullif(lower(trim(regexp_replace(nfc_normalize(Transaktionstype), '\s+', ' ', 'g'))), '') AS k, trim(nfc_normalize(Transaktionstype)) AS sp FROM bank_txn_landing),
s AS (SELECT k, sp, count(*) AS n FROM k WHERE k IS NOT NULL GROUP BY 1, 2)
SELECT sha256(k) AS type_key, arg_min(sp, (-n, sp)) AS transaction_type, sum(n) AS n_transactions
FROM s GROUP BY k
