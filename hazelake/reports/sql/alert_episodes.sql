SELECT
    state, capital, min(clock_hour) AS first_hour, max(clock_hour) AS last_hour,
    count(DISTINCT clock_hour)::INT AS hour_count,
    max(aqi) AS peak_aqi, max(risk_score) AS peak_risk_score
FROM (
    SELECT *, clock_hour - INTERVAL 1 HOUR
        * dense_rank() OVER (PARTITION BY state, capital ORDER BY clock_hour) AS episode
    FROM valid_air
    WHERE alerts
)
GROUP BY state, capital, episode
