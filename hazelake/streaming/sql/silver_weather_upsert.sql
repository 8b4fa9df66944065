SELECT
    state, capital, date,
    last(max_temp_c ORDER BY ingested_at, max_temp_c)
        FILTER (max_temp_c IS NOT NULL) AS max_temp_c,
    last(min_temp_c ORDER BY ingested_at, min_temp_c)
        FILTER (min_temp_c IS NOT NULL) AS min_temp_c,
    last(wind_speed_kmph ORDER BY ingested_at, wind_speed_kmph)
        FILTER (wind_speed_kmph IS NOT NULL) AS wind_speed_kmph,
    last(precipitation_mm ORDER BY ingested_at, precipitation_mm)
        FILTER (precipitation_mm IS NOT NULL) AS precipitation_mm,
    max(ingested_at) AS updated_at
FROM valid_weather
GROUP BY state, capital, date
