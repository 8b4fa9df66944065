SELECT
    state, capital, date, count(*) AS readings,
    avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi, avg(pm25) AS avg_pm25
FROM valid_air
WHERE date + INTERVAL 1 DAY <= (SELECT max(timestamp) - INTERVAL 10 MINUTE FROM valid_air)
GROUP BY ALL
