WITH hours AS (
    SELECT state, capital, measure, clock_hour, max(value) AS value
    FROM valid_air UNPIVOT (value FOR measure IN (pm25, pm10, co, no2, so2, o3))
    GROUP BY state, capital, measure, clock_hour
),
runs AS (
    SELECT *, clock_hour - INTERVAL 1 HOUR
        * row_number() OVER (PARTITION BY state, capital, measure, value ORDER BY clock_hour) AS run
    FROM hours
)
SELECT
    state, capital, measure, min(clock_hour) AS first_hour, max(clock_hour) AS last_hour,
    count(*)::INT AS hour_count, value
FROM runs
GROUP BY state, capital, measure, value, run
HAVING count(*) >= 6
