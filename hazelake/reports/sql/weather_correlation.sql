WITH air AS (
    SELECT state, capital, date, pollutant, avg(value) AS x
    FROM valid_air UNPIVOT (value FOR pollutant IN (aqi, pm25, pm10, co, no2, so2, o3))
    GROUP BY ALL
),
weather AS (
    SELECT state, capital, date, weather_measure, avg(value) AS y
    FROM valid_weather
    UNPIVOT (
        value FOR weather_measure IN (max_temp_c, min_temp_c, wind_speed_kmph, precipitation_mm))
    GROUP BY ALL
)
SELECT
    capital, pollutant, weather_measure, count(*) AS day_count,
    CASE WHEN count(*) >= 3 AND max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9
        THEN corr(x, y) END AS correlation
FROM air JOIN weather USING (state, capital, date)
GROUP BY capital, pollutant, weather_measure
