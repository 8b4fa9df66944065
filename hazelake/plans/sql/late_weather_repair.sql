WITH lacking AS (
    SELECT * FROM valid_air
    ANTI JOIN (FROM valid_weather WHERE ingested_at < TIMESTAMP '2024-02-01')
        USING (state, capital, date)
    WHERE ingested_at < TIMESTAMP '2024-02-01'
)
SELECT
    state, capital, a.timestamp, aqi, max_temp_c, min_temp_c, wind_speed_kmph, precipitation_mm,
    w.timestamp IS NOT NULL AS repaired
FROM lacking a LEFT JOIN latest_weather w USING (state, capital, date)
