WITH measured AS (
    SELECT capital, date, 1 AS reading, risk_score, aqi, pm25, pm10, co, no2, so2, o3
    FROM valid_air
    UNION ALL BY NAME
    SELECT capital, date, max_temp_c, min_temp_c, wind_speed_kmph, precipitation_mm
    FROM valid_weather
)
SELECT
    capital, d.date, count(reading) AS readings,
    avg(aqi) AS average_rolling_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
    avg(co) AS avg_co, max(co) AS max_co, min(co) AS min_co,
    avg(no2) AS avg_no2, max(no2) AS max_no2, min(no2) AS min_no2,
    avg(o3) AS avg_o3, max(o3) AS max_o3, min(o3) AS min_o3,
    avg(pm10) AS avg_pm10, max(pm10) AS max_pm10, min(pm10) AS min_pm10,
    avg(pm25) AS avg_pm25, max(pm25) AS max_pm25, min(pm25) AS min_pm25,
    avg(so2) AS avg_so2, max(so2) AS max_so2, min(so2) AS min_so2,
    avg(max_temp_c) AS avg_max_temp_c,
    max(max_temp_c) AS max_max_temp_c,
    min(max_temp_c) AS min_max_temp_c,
    avg(min_temp_c) AS avg_min_temp_c,
    max(min_temp_c) AS max_min_temp_c,
    min(min_temp_c) AS min_min_temp_c,
    avg(precipitation_mm) AS avg_precipitation_mm,
    max(precipitation_mm) AS max_precipitation_mm,
    min(precipitation_mm) AS min_precipitation_mm,
    avg(wind_speed_kmph) AS avg_wind_speed_kmph,
    max(wind_speed_kmph) AS max_wind_speed_kmph,
    min(wind_speed_kmph) AS min_wind_speed_kmph,
    avg(risk_score) AS avg_risk_score
FROM (SELECT DISTINCT capital, date FROM valid_air) d JOIN measured m USING (capital)
WHERE m.date BETWEEN d.date - 6 AND d.date
GROUP BY capital, d.date
