WITH peaks AS (
    SELECT state, capital, timestamp, arg_max(geo_risk_zone, aqi) AS to_zone, max(aqi) AS aqi
    FROM indexed_air
    GROUP BY state, capital, timestamp
),
changes AS (
    SELECT
        state, capital, timestamp,
        lag(to_zone) OVER (PARTITION BY state, capital ORDER BY timestamp) AS from_zone,
        to_zone, aqi
    FROM peaks
    QUALIFY from_zone IS DISTINCT FROM to_zone
)
SELECT *, lag(timestamp) OVER (PARTITION BY state, capital ORDER BY timestamp) AS previous_change
FROM changes
