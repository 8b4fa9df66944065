WITH loaded AS (
    SELECT *, run_id = min(run_id) OVER (PARTITION BY feed, state, capital, timestamp) AS is_new
    FROM (
        SELECT 'air' AS feed, run_id, state, capital, timestamp FROM typed_air
        UNION ALL
        SELECT 'weather', run_id, state, capital, date::TIMESTAMP FROM typed_weather
    )
)
SELECT
    run_id, feed,
    count(state) AS row_count,
    count(DISTINCT state || '|' || capital) AS location_count,
    count(state) - count(timestamp) AS bad_time_rows,
    count(*) FILTER (timestamp::DATE NOT BETWEEN start_date AND end_date) AS out_of_range_rows,
    count(DISTINCT state || '|' || capital || '|' || timestamp) FILTER (is_new) AS new_keys,
    count(timestamp) - new_keys AS repeated_rows
FROM (SELECT *, unnest(['air', 'weather']) AS feed FROM ingest_runs)
LEFT JOIN loaded USING (run_id, feed)
GROUP BY run_id, feed
