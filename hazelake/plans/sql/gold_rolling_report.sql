SELECT
    capital, year, month, day,
    avg(aqi) OVER w AS average_rolling_aqi, max(aqi) OVER w AS max_aqi, min(aqi) OVER w AS min_aqi,
    avg(co) OVER w AS avg_co, max(co) OVER w AS max_co, min(co) OVER w AS min_co,
    avg(no2) OVER w AS avg_no2, max(no2) OVER w AS max_no2, min(no2) OVER w AS min_no2,
    avg(o3) OVER w AS avg_o3, max(o3) OVER w AS max_o3, min(o3) OVER w AS min_o3,
    avg(pm10) OVER w AS avg_pm10, max(pm10) OVER w AS max_pm10, min(pm10) OVER w AS min_pm10,
    avg(pm25) OVER w AS avg_pm25, max(pm25) OVER w AS max_pm25, min(pm25) OVER w AS min_pm25,
    avg(so2) OVER w AS avg_so2, max(so2) OVER w AS max_so2, min(so2) OVER w AS min_so2,
    avg(max_temp_c) OVER w AS avg_max_temp_c,
    max(max_temp_c) OVER w AS max_max_temp_c,
    min(max_temp_c) OVER w AS min_max_temp_c,
    avg(min_temp_c) OVER w AS avg_min_temp_c,
    max(min_temp_c) OVER w AS max_min_temp_c,
    min(min_temp_c) OVER w AS min_min_temp_c,
    avg(precipitation_mm) OVER w AS avg_precipitation_mm,
    max(precipitation_mm) OVER w AS max_precipitation_mm,
    min(precipitation_mm) OVER w AS min_precipitation_mm,
    avg(wind_speed_kmph) OVER w AS avg_wind_speed_kmph,
    max(wind_speed_kmph) OVER w AS max_wind_speed_kmph,
    min(wind_speed_kmph) OVER w AS min_wind_speed_kmph,
    avg(risk_score) OVER w AS avg_risk_score
FROM environment
WINDOW w AS (
    PARTITION BY capital
    ORDER BY date NULLS FIRST, timestamp, state, aqi NULLS FIRST, co NULLS FIRST, no2 NULLS FIRST,
        o3 NULLS FIRST, pm10 NULLS FIRST, pm25 NULLS FIRST, so2 NULLS FIRST, max_temp_c NULLS FIRST,
        min_temp_c NULLS FIRST, precipitation_mm NULLS FIRST, wind_speed_kmph NULLS FIRST
    ROWS 6 PRECEDING)
