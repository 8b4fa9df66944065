SELECT
    state, capital, latitude, longitude, date,
    max_temp_c, min_temp_c, wind_speed_kmph, precipitation_mm,
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    date::TIMESTAMP AS timestamp
FROM typed_weather
