SELECT
    state, capital, latitude, longitude, timestamp, aqi, pm25, pm10, co, no2, so2, o3,
    CASE WHEN ingested_at < TIMESTAMP '2024-02-01' THEN 1 ELSE 2 END AS run_number
FROM typed_air
