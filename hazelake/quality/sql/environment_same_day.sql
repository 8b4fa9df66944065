SELECT
    state, capital, a.timestamp, date, year, month, day,
    aqi, co, no2, o3, pm10, pm25, so2, max_temp_c, min_temp_c, precipitation_mm, wind_speed_kmph,
    w.timestamp IS NOT NULL AS has_weather,
    CASE WHEN aqi IS NULL THEN 'Unknown' ELSE geo_risk_zone END AS geo_risk_zone
FROM latest_air a LEFT JOIN latest_weather w USING (state, capital, date)
