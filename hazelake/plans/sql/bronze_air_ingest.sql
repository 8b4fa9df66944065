SELECT state, capital, latitude, longitude, raw_time AS timestamp, aqi, pm25, pm10, co, no2, so2, o3
FROM fetched_air
