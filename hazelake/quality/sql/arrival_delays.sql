SELECT
    feed,
    (ingested_at::DATE - date)::INT AS delay_days,
    count(*) AS row_count,
    count(DISTINCT (state, capital)) AS location_count,
    sum(count(*)) OVER (PARTITION BY feed ORDER BY delay_days)
        / sum(count(*)) OVER (PARTITION BY feed) AS share_so_far
FROM (
    SELECT 'air' AS feed, state, capital, date, ingested_at FROM valid_air
    UNION ALL
    SELECT 'weather', state, capital, date, ingested_at FROM valid_weather
)
GROUP BY feed, delay_days
