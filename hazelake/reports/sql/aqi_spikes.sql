WITH hours AS (
    SELECT state, capital, clock_hour AS timestamp, max(aqi) AS aqi
    FROM indexed_air
    GROUP BY state, capital, clock_hour
),
compared AS (
    SELECT
        *,
        (count(*) OVER w)::INT AS baseline_hours,
        avg(aqi) OVER w AS baseline_mean,
        stddev_samp(aqi) OVER w AS baseline_stddev
    FROM hours
    WINDOW w AS (
        PARTITION BY state, capital ORDER BY timestamp
        RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
    QUALIFY baseline_hours >= 24 AND min(aqi) OVER w < max(aqi) OVER w
)
SELECT *, (aqi - baseline_mean) / baseline_stddev AS z_score FROM compared WHERE z_score > 4
