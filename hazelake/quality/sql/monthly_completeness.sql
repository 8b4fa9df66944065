WITH expected AS (
    SELECT state, capital,
        unnest(generate_series(min(clock_hour), max(clock_hour), INTERVAL 1 HOUR)) AS clock_hour
    FROM valid_air
    GROUP BY state, capital
),
hours AS (
    SELECT *, count(present) OVER (PARTITION BY state, capital ORDER BY clock_hour) AS stretch
    FROM expected
    LEFT JOIN (SELECT DISTINCT state, capital, clock_hour, true AS present FROM indexed_air)
        USING (state, capital, clock_hour)
),
stretches AS (
    SELECT
        state, capital, year(clock_hour)::INT AS year, month(clock_hour)::INT AS month, stretch,
        count(*) AS hour_count, count(present) AS present_count
    FROM hours
    GROUP BY ALL
)
SELECT
    state, capital, year, month,
    sum(hour_count)::INT AS expected_hours,
    sum(present_count)::INT AS present_hours,
    present_hours / expected_hours AS completeness,
    max(hour_count - present_count)::INT AS longest_gap_hours
FROM stretches
GROUP BY state, capital, year, month
