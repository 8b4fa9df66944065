SELECT state, capital, latitude, longitude, timestamp, aqi, pm25, pm10, co, no2, so2, o3
FROM typed_air
