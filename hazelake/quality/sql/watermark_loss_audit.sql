WITH events AS (
    SELECT run_id, 'air' AS feed, timestamp FROM valid_air
    UNION ALL
    SELECT run_id, 'weather', timestamp FROM valid_weather
),
reached AS (
    SELECT
        run_id,
        (SELECT max(timestamp) FROM valid_air e WHERE e.run_id < r.run_id) AS air,
        (SELECT max(timestamp) FROM valid_weather e WHERE e.run_id < r.run_id) AS weather
    FROM (SELECT DISTINCT run_id FROM events) r
),
watermarks AS (
    SELECT run_id, CASE WHEN air <= weather THEN air WHEN air > weather THEN weather END
        - INTERVAL 10 MINUTE AS watermark
    FROM reached
)
SELECT
    run_id, feed, watermark, count(*) AS row_count,
    count(*) FILTER (timestamp <= watermark) AS late_rows,
    max(date_diff('minute', timestamp, watermark)) FILTER (timestamp <= watermark)
        AS max_late_minutes
FROM events JOIN watermarks USING (run_id)
GROUP BY run_id, feed, watermark
