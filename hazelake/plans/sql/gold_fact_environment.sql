SELECT DISTINCT
    max_temp_c, min_temp_c, precipitation_mm, wind_speed_kmph, aqi, co, no2, o3, pm10, pm25, so2,
    danger_level, diseases, sha256(state || '||' || capital) AS fact_id
FROM environment
