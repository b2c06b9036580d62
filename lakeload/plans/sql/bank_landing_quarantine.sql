-- Landed bank rows failing validation, with the failed rules.
WITH r AS (
  SELECT file_path, year, month, day, Status, Instrument_navn, Opdateret_den, Transaktionstype, Antal, Total,
    list_filter([
      CASE WHEN CASE WHEN regexp_full_match(Opdateret_den, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN TRY_STRPTIME(Opdateret_den, '%d-%m-%Y')::DATE END IS NULL THEN 'bad_date' END,
      CASE WHEN NOT coalesce(regexp_full_match(Total, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]{2}'), false) THEN 'bad_amount' END,
      CASE WHEN Antal IS NOT NULL AND Antal <> '' AND NOT regexp_full_match(Antal, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)') THEN 'bad_quantity' END,
      CASE WHEN Instrument_navn IS NULL OR regexp_full_match(Instrument_navn, '\s*') THEN 'no_instrument' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM bank_txn_landing)
SELECT * FROM r WHERE len(reasons) > 0
