-- Master data of every meter delivering series, with window span and latest resolution.
WITH s AS (
  SELECT meter_id, min(window_start) AS first_window, max(window_start) AS last_window,
         arg_max(flatten(list_transform(TimeSeries, lambda t: t.Period))[1].resolution,
                 (fetched_at, window_start))
           FILTER (WHERE len(flatten(list_transform(TimeSeries, lambda t: t.Period))) > 0) AS series_resolution
  FROM meter_series GROUP BY 1
)
SELECT s.meter_id, m.type_of_mp, m.settlement_method, m.meter_reading_occurrence, m.parent_meter_id,
       m.postcode, m.city_name, m.balance_supplier_name, s.first_window, s.last_window, s.series_resolution
FROM s LEFT JOIN metering_points m USING (meter_id)
