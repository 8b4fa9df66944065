SELECT
    capital,
    (date - days_back)::TIMESTAMP AS window_start,
    (date - days_back + 7)::TIMESTAMP AS window_end,
    count(*) AS readings, avg(aqi) AS average_rolling_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi
FROM (SELECT capital, date, aqi, unnest(range(7))::INT AS days_back FROM valid_air)
GROUP BY ALL
