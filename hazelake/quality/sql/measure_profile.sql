WITH measures AS (
    SELECT 'air' AS feed, unnest(['aqi', 'pm25', 'pm10', 'co', 'no2', 'so2', 'o3']) AS measure
    UNION ALL
    SELECT 'weather', unnest(['max_temp_c', 'min_temp_c', 'wind_speed_kmph', 'precipitation_mm'])
),
cells AS (
    SELECT run_id, measure, value FROM bronze_air
    UNPIVOT INCLUDE NULLS (value FOR measure IN (aqi, pm25, pm10, co, no2, so2, o3))
    UNION ALL
    SELECT run_id, measure, value FROM bronze_weather
    UNPIVOT INCLUDE NULLS (
        value FOR measure IN (max_temp_c, min_temp_c, wind_speed_kmph, precipitation_mm))
)
SELECT
    feed, measure,
    count(run_id) AS row_count,
    count(run_id) - count(value) AS null_count,
    count(*) FILTER (value < 0) AS negative_count,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_value, stddev_samp(value) AS stddev_value
FROM measures LEFT JOIN cells USING (measure)
GROUP BY feed, measure
