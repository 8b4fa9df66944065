SELECT
    state, capital, year, month, count(*) AS readings,
    avg(aqi) AS average_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi, avg(pm25) AS avg_pm25,
    max(max(ingested_at)) OVER (PARTITION BY year, month) >= TIMESTAMP '2024-02-01' AS refreshed
FROM valid_air
GROUP BY state, capital, year, month
