WITH span AS (
    SELECT generate_series(min(date), max(date), INTERVAL 1 DAY) AS days
    FROM (SELECT date FROM valid_air UNION SELECT date FROM valid_weather)
),
wanted AS (
    SELECT feed, state, capital, unnest(days)::DATE AS date
    FROM (SELECT *, unnest(['air', 'weather']) AS feed, (FROM span) AS days FROM locations)
),
missing AS (
    FROM wanted
    EXCEPT
    SELECT 'air', state, capital, date FROM valid_air
    WHERE coalesce(aqi, pm25, pm10, co, no2, so2, o3) IS NOT NULL
    EXCEPT
    SELECT 'weather', state, capital, date FROM valid_weather
    WHERE coalesce(max_temp_c, min_temp_c, wind_speed_kmph, precipitation_mm) IS NOT NULL
)
SELECT
    feed, state, capital, min(date) AS start_date, max(date) AS end_date,
    count(*)::INT AS missing_days
FROM (
    SELECT *, date - (row_number() OVER (PARTITION BY feed, state ORDER BY date))::INT AS run
    FROM missing
)
GROUP BY feed, state, capital, run
