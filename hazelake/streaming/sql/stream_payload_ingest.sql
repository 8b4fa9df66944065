SELECT DISTINCT fetch_id, item_index, state, capital, timestamp, aqi, pm25, pm10, co, no2, so2, o3
FROM fetched_air
WHERE timestamp IS NOT NULL
