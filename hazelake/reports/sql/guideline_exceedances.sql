WITH hours AS (
    SELECT state, capital, clock_hour, pollutant, avg(value) AS value
    FROM valid_air UNPIVOT INCLUDE NULLS (value FOR pollutant IN (pm25, pm10, co, no2, so2, o3))
    GROUP BY ALL
),
means AS (
    SELECT * REPLACE (
        CASE WHEN pollutant <> 'o3' THEN value
            WHEN count(value) OVER recent >= 6 THEN avg(value) OVER recent END AS value)
    FROM hours
    WINDOW recent AS (
        PARTITION BY state, capital, pollutant ORDER BY clock_hour RANGE INTERVAL 7 HOUR PRECEDING)
),
days AS (
    SELECT
        state, capital, clock_hour::DATE AS date, pollutant,
        CASE WHEN pollutant = 'o3' THEN max(value) ELSE avg(value) END AS exposure
    FROM means
    GROUP BY state, capital, date, pollutant
    HAVING count(value) >= 18
),
levels (pollutant, guideline) AS (
    VALUES ('pm25', 15e0), ('pm10', 45), ('co', 4000), ('no2', 25), ('so2', 40), ('o3', 100)
)
SELECT
    state, capital, year(date)::INT AS year, month(date)::INT AS month, pollutant, guideline,
    count(*) AS measured_days,
    count(*) FILTER (exposure > guideline + 1e-9) AS days_above,
    max(exposure) AS worst_exposure
FROM days JOIN levels USING (pollutant)
GROUP BY ALL
