WITH ranked AS (
    SELECT
        year, month,
        (row_number() OVER (PARTITION BY year, month ORDER BY avg(aqi) DESC, capital))::INT
            AS aqi_rank,
        capital, avg(aqi) AS average_aqi
    FROM indexed_air
    GROUP BY year, month, capital
)
SELECT r.*, p.aqi_rank AS previous_rank, p.average_aqi AS previous_average_aqi
FROM ranked r
LEFT JOIN ranked p ON p.capital = r.capital AND p.year * 12 + p.month + 1 = r.year * 12 + r.month
WHERE r.aqi_rank <= 10
