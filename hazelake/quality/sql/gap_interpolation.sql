WITH known AS (
    SELECT state, capital, clock_hour AS timestamp, avg(aqi) AS aqi
    FROM indexed_air
    GROUP BY state, capital, clock_hour
),
pairs AS (
    SELECT *, date_diff('hour', timestamp, lead(timestamp) OVER w) AS span,
        lead(aqi) OVER w AS next_aqi
    FROM known
    WINDOW w AS (PARTITION BY state, capital ORDER BY timestamp)
)
SELECT *, false AS interpolated FROM known
UNION ALL
SELECT
    state, capital, timestamp + step * INTERVAL 1 HOUR, aqi + (next_aqi - aqi) * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM pairs WHERE span <= 6)
