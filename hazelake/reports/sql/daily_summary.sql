WITH days AS (
    SELECT
        state, capital, date, count(*) AS row_count,
        avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
        avg(pm25) AS avg_pm25, avg(pm10) AS avg_pm10, avg(risk_score) AS avg_risk_score
    FROM valid_air
    GROUP BY ALL
)
SELECT
    state, capital, date, coalesce(row_count, 0) AS readings,
    avg_aqi, max_aqi, min_aqi, avg_pm25, avg_pm10, avg_risk_score,
    max_temp_c, min_temp_c, wind_speed_kmph, precipitation_mm
FROM days FULL JOIN latest_weather USING (state, capital, date)
