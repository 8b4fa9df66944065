SELECT 'air' AS feed, state, capital, timestamp AS observed_at, measure, value
FROM valid_air UNPIVOT (value FOR measure IN (aqi, pm25, pm10, co, no2, so2, o3))
UNION ALL
SELECT 'weather', state, capital, timestamp, measure, value
FROM valid_weather
UNPIVOT (value FOR measure IN (max_temp_c, min_temp_c, wind_speed_kmph, precipitation_mm))
