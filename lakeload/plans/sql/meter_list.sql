-- Every meter known from master data or series.
WITH s AS (SELECT meter_id, count(DISTINCT window_start) AS n_windows FROM meter_series GROUP BY 1),
     d AS (SELECT DISTINCT meter_id FROM metering_points)
SELECT coalesce(d.meter_id, s.meter_id) AS meter_id, d.meter_id IS NOT NULL AS has_details,
       s.meter_id IS NOT NULL AS has_series, coalesce(s.n_windows, 0) AS n_windows
FROM d FULL JOIN s ON d.meter_id = s.meter_id
