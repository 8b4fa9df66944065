WITH RECURSIVE days AS (
    SELECT state, capital, date, avg(aqi) AS avg_aqi,
        row_number() OVER (PARTITION BY state, capital ORDER BY date) AS step
    FROM indexed_air
    GROUP BY state, capital, date
),
smoothed AS (
    SELECT *, avg_aqi AS level, 0e0 AS trend FROM days WHERE step = 1
    UNION ALL
    SELECT
        d.*,
        0.25 * d.avg_aqi + 0.75 * (s.level + s.trend) AS next_level,
        0.1 * (next_level - s.level) + 0.9 * s.trend
    FROM smoothed s
    JOIN days d ON d.state = s.state AND d.capital = s.capital AND d.step = s.step + 1
)
SELECT * EXCLUDE (step) FROM smoothed
