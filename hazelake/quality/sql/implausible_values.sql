WITH checked AS (
    SELECT 'air' AS feed, state, capital, date, unnest(map_entries(MAP {
        'negative_aqi': aqi < 0, 'negative_pm25': pm25 < 0, 'negative_pm10': pm10 < 0,
        'negative_co': co < 0, 'negative_no2': no2 < 0, 'negative_so2': so2 < 0,
        'negative_o3': o3 < 0, 'pm25_above_pm10': pm25 > pm10})) AS outcome
    FROM valid_air
    UNION ALL
    SELECT 'weather', state, capital, date, unnest(map_entries(MAP {
        'min_above_max_temp': min_temp_c > max_temp_c, 'negative_wind': wind_speed_kmph < 0,
        'negative_precipitation': precipitation_mm < 0}))
    FROM valid_weather
)
SELECT
    feed, state, capital, outcome.key AS fault,
    count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM checked
WHERE outcome.value
GROUP BY ALL
