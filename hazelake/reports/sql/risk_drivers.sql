WITH points AS (
    SELECT
        capital, year, month,
        unnest(['aqi', 'pm25', 'pm10', 'co', 'no2']) AS measure,
        unnest([aqi / 500 * 35, pm25 / 300 * 25, pm10 / 500 * 15, co / 2000 * 15, no2 / 400 * 10])
            AS earned
    FROM valid_air
    WHERE risk_score IS NOT NULL
)
SELECT
    capital, year, month, measure, count(*) AS readings, avg(earned) AS avg_points,
    avg(earned) / nullif(sum(avg(earned)) OVER (PARTITION BY capital, year, month), 0) AS share
FROM points
GROUP BY capital, year, month, measure
