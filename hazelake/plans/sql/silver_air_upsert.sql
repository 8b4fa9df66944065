WITH fresh AS (
    SELECT state, capital, timestamp, aqi, pm25, pm10, co, no2, so2, o3
    FROM fetched_air
    WHERE timestamp IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, capital, timestamp
        ORDER BY fetched_at DESC, aqi DESC NULLS LAST, pm25 DESC NULLS LAST, pm10 DESC NULLS LAST,
            co DESC NULLS LAST, no2 DESC NULLS LAST, so2 DESC NULLS LAST, o3 DESC NULLS LAST)
),
known AS (
    SELECT state, capital, timestamp, aqi, pm25, pm10, co, no2, so2, o3 FROM latest_air
)
SELECT *, 'inserted' AS action FROM fresh ANTI JOIN known USING (state, capital, timestamp)
UNION ALL
SELECT *, 'updated'
FROM (FROM fresh EXCEPT FROM known) SEMI JOIN known USING (state, capital, timestamp)
UNION ALL
SELECT *, 'unchanged' FROM (FROM fresh INTERSECT FROM known)
UNION ALL
SELECT *, 'unchanged' FROM known ANTI JOIN fresh USING (state, capital, timestamp)
