SELECT
    state, capital, year, month, isodow(date) >= 6 AS is_weekend, count(*) AS fact_rows,
    avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, avg(pm25) AS avg_pm25, avg(no2) AS avg_no2
FROM latest_air
GROUP BY ALL
