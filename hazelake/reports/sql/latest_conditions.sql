WITH newest AS (
    SELECT state, capital, timestamp, aqi, geo_risk_zone
    FROM indexed_air SEMI JOIN locations USING (state, capital)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, capital ORDER BY timestamp DESC, ingested_at DESC, aqi DESC)
)
SELECT
    l.state, l.capital, l.latitude, l.longitude, n.timestamp, aqi,
    coalesce(n.geo_risk_zone, 'Unknown') AS geo_risk_zone,
    (date_diff('minute', n.timestamp, (SELECT max(timestamp) FROM newest)) // 60)::INT
        AS hours_behind,
    w.date AS weather_date, max_temp_c, min_temp_c, wind_speed_kmph, precipitation_mm
FROM locations l
LEFT JOIN newest n ON n.state = l.state AND n.capital = l.capital
LEFT JOIN latest_weather w
    ON w.state = l.state AND w.capital = l.capital AND w.timestamp <= n.timestamp
QUALIFY 1 = row_number() OVER (PARTITION BY l.state ORDER BY w.date DESC)
