WITH measured AS (
    SELECT 'air' AS feed, state, capital, timestamp, measure, value
    FROM valid_air UNPIVOT (value FOR measure IN (aqi, pm25, pm10, co, no2, so2, o3))
    UNION ALL
    SELECT 'weather', state, capital, timestamp, measure, value
    FROM valid_weather
        UNPIVOT (value FOR measure IN (max_temp_c, min_temp_c, wind_speed_kmph, precipitation_mm))
),
spreads AS (
    SELECT feed, timestamp, measure, max(value) - min(value) AS spread
    FROM measured
    GROUP BY feed, state, capital, timestamp, measure
    HAVING count(*) > 1
)
SELECT
    feed, year(timestamp)::INT AS year, month(timestamp)::INT AS month, measure,
    count(*) AS refetched,
    count(*) FILTER (spread > 0) AS revised,
    avg(spread) FILTER (spread > 0) AS avg_spread,
    max(spread) FILTER (spread > 0) AS max_spread
FROM spreads
GROUP BY ALL
