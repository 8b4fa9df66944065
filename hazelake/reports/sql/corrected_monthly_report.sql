WITH hours AS (
    SELECT
        a.* REPLACE (
            if(aqi IS NULL, NULL, danger_level) AS danger_level,
            if(risk_score IS NULL, NULL, risk_level) AS risk_level,
            if(aqi IS NULL, NULL, recommendation) AS recommendation,
            if(aqi IS NULL, NULL, geo_risk_zone) AS geo_risk_zone),
        max_temp_c, min_temp_c, precipitation_mm, wind_speed_kmph
    FROM latest_air a
    LEFT JOIN latest_weather USING (state, capital, date)
),
label_counts AS (
    SELECT state, capital, year, month, class, label, count(*) AS occurrences
    FROM hours
    UNPIVOT (label FOR class IN (danger_level, risk_level, recommendation, geo_risk_zone))
    GROUP BY ALL
),
commonest AS (
    SELECT
        state, capital, year, month, class, first(label ORDER BY occurrences DESC, label) AS label
    FROM label_counts
    GROUP BY ALL
)
SELECT
    state, capital, year, month,
    avg(aqi) AS average_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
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
    avg(risk_score) AS avg_risk_score,
    max(label) FILTER (class = 'danger_level') AS common_danger_level,
    max(label) FILTER (class = 'risk_level') AS common_risk_level,
    max(label) FILTER (class = 'recommendation') AS common_recommendation,
    max(label) FILTER (class = 'geo_risk_zone') AS common_geo_risk_zone
FROM (FROM hours UNION ALL BY NAME FROM commonest)
GROUP BY state, capital, year, month
