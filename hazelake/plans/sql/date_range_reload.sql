SELECT
    state, capital, date, timestamp, aqi, pm25, pm10, co, no2, so2, o3,
    date BETWEEN DATE '2024-01-25' AND DATE '2024-02-05' AS reloaded
FROM valid_air
WHERE reloaded OR ingested_at < TIMESTAMP '2024-02-01'
