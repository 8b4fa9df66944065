SELECT
    CASE grouping(month, capital, state)
        WHEN 0 THEN 'location' WHEN 1 THEN 'capital' WHEN 3 THEN 'month' ELSE 'all' END AS level,
    year, month, capital, state,
    count(*) FILTER (peak < 50) AS safe_hours,
    count(*) FILTER (peak >= 50 AND peak < 100) AS yellow_hours,
    count(*) FILTER (peak >= 100 AND peak < 200) AS orange_hours,
    count(*) FILTER (peak >= 200) AS red_hours,
    count(*) FILTER (peak IS NULL) AS unknown_hours
FROM (SELECT year, month, capital, state, clock_hour, max(aqi) AS peak FROM valid_air GROUP BY ALL)
GROUP BY ROLLUP ((year, month), capital, state)
