-- Typed bank transactions with stock and type keys.
SELECT sha256(nullif(lower(trim(regexp_replace(nfc_normalize(Instrument_navn), '\s+', ' ', 'g'))), '')) AS stock_key, sha256(nullif(lower(trim(regexp_replace(nfc_normalize(Transaktionstype), '\s+', ' ', 'g'))), '')) AS type_key,
       nullif(lower(trim(regexp_replace(nfc_normalize(Status), '\s+', ' ', 'g'))), '') AS status, CASE WHEN regexp_full_match(Opdateret_den, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_STRPTIME(Opdateret_den, '%d-%m-%Y')::DATE END AS trade_date, CASE WHEN regexp_full_match(Antal, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)') THEN TRY_CAST(replace(Antal, '.', '') AS BIGINT) END AS quantity, CASE WHEN regexp_full_match(Total, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2}') THEN CAST(replace(replace(Total, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS amount,
       regexp_replace(file_path, '^landing/', '') AS dwh_filename
FROM bank_txn_landing
