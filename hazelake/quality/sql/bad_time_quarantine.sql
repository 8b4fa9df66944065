SELECT
    feed, state, capital, raw_time,
    CASE WHEN raw_time IS NULL THEN 'missing' WHEN well_shaped THEN 'impossible'
        ELSE 'malformed' END AS reason,
    run_id
FROM (
    SELECT 'air' AS feed, state, capital, raw_time, run_id,
        regexp_full_match(raw_time, '\d{4}-\d\d-\d\dT\d\d:\d\d') AS well_shaped
    FROM typed_air
    WHERE timestamp IS NULL
    UNION ALL
    SELECT 'weather', state, capital, raw_time, run_id,
        regexp_full_match(raw_time, '\d{4}-\d\d-\d\d')
    FROM typed_weather
    WHERE date IS NULL
)
