SELECT state, capital, timestamp, aqi, pm25, pm10, co, no2, so2, o3, ingested_at, copies, versions
FROM latest_air
JOIN (
    SELECT state, capital, timestamp, count(*) AS copies,
        count(DISTINCT [aqi, pm25, pm10, co, no2, so2, o3]) AS versions
    FROM valid_air
    GROUP BY ALL
) USING (state, capital, timestamp)
