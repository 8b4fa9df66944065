SELECT
    state, capital, latitude, longitude, raw_time AS date,
    measures[1] AS max_temp_c, measures[2] AS min_temp_c,
    measures[3] AS wind_speed_kmph, measures[4] AS precipitation_mm
FROM response_items
WHERE feed = 'weather'
