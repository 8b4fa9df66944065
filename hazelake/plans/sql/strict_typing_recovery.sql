WITH typed AS (
    SELECT *, raw_time IS NOT NULL AND time IS NULL AS is_bad
    FROM (
        SELECT 'air' AS feed, raw_time, timestamp AS time, ingested_at FROM typed_air
        UNION ALL
        SELECT 'weather', raw_time, date::TIMESTAMP, ingested_at FROM typed_weather
    )
),
runs AS (
    SELECT *, run_number = 2 AND feed IN (SELECT feed FROM typed WHERE is_bad) AS failed
    FROM (VALUES ('air'), ('weather')) feeds (feed), (VALUES (1), (2), (3)) numbers (run_number)
)
SELECT
    r.feed, run_number, failed, count(t.feed) AS row_count,
    count(t.feed) - count(time) AS null_times, max(time) AS latest_time
FROM runs r
LEFT JOIN typed t
    ON r.feed = t.feed
    AND ((run_number > 1 AND NOT failed) OR (ingested_at < TIMESTAMP '2024-02-01' AND NOT is_bad))
GROUP BY ALL
