SELECT
    sha256(concat_ws('||', state, capital, strftime(a.timestamp, '%Y-%m-%d %H:%M:%S'))) AS fact_id,
    sha256(state || '||' || capital) AS location_id,
    sha256(strftime(a.timestamp, '%Y-%m-%d||%Y-%m-%d %H:%M:%S')) AS date_id,
    aqi, co, no2, o3, pm10, pm25, so2, max_temp_c, min_temp_c, precipitation_mm, wind_speed_kmph
FROM latest_air a LEFT JOIN latest_weather w USING (state, capital, date)
