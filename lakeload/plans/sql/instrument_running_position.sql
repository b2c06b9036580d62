-- Running holding per instrument over trade dates.
WITH r AS (
  SELECT nullif(lower(trim(regexp_replace(nfc_normalize(Instrument_navn), '\s+', ' ', 'g'))), '') AS name, CASE WHEN regexp_full_match(Opdateret_den, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_STRPTIME(Opdateret_den, '%d-%m-%Y')::DATE END AS d, nullif(lower(trim(regexp_replace(nfc_normalize(Transaktionstype), '\s+', ' ', 'g'))), '') AS kind,
         coalesce(CASE WHEN regexp_full_match(Antal, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)') THEN TRY_CAST(replace(Antal, '.', '') AS BIGINT) END, 0) AS q
  FROM bank_txn_landing WHERE nullif(lower(trim(regexp_replace(nfc_normalize(Status), '\s+', ' ', 'g'))), '') = 'udført'
), daily AS (
  SELECT sha256(name) AS stock_key, d AS trade_date,
         CAST(sum(CASE kind WHEN 'køb' THEN q WHEN 'salg' THEN -q ELSE 0 END) AS BIGINT) AS net_quantity
  FROM r WHERE name IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(sum(net_quantity) OVER (PARTITION BY stock_key ORDER BY trade_date) AS BIGINT) AS position
FROM daily
