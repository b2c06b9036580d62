-- Meters whose series resolution disagrees with the declared reading interval.
WITH res AS (
  SELECT meter_id, list_sort(list_distinct(list(per.resolution))) AS series_resolutions
  FROM (SELECT meter_id, unnest(ts.Period) AS per
        FROM (SELECT meter_id, unnest(TimeSeries) AS ts FROM meter_series))
  GROUP BY 1
)
SELECT m.meter_id, m.meter_reading_occurrence AS declared, r.series_resolutions
FROM metering_points m JOIN res r USING (meter_id)
WHERE len(r.series_resolutions) > 0
  AND r.series_resolutions IS DISTINCT FROM [m.meter_reading_occurrence]
