WITH matched AS (
    SELECT a.state, a.capital, count(w.date) AS matches, count(DISTINCT w.date) AS days
    FROM (SELECT *, row_number() OVER () AS reading FROM valid_air) a
    LEFT JOIN valid_weather w
        ON a.state = w.state AND a.capital = w.capital
        AND a.timestamp BETWEEN w.timestamp AND w.timestamp + INTERVAL 24 HOUR
    GROUP BY a.state, a.capital, reading
)
SELECT
    state, capital, count(*) AS readings,
    count(*) FILTER (matches = 0) AS unmatched,
    count(*) FILTER (matches = 1) AS matched_once,
    count(*) FILTER (matches > 1) AS matched_many,
    count(*) FILTER (days = 2) AS matched_two_days,
    sum(greatest(matches, 1))::BIGINT AS joined_rows
FROM matched
GROUP BY state, capital
