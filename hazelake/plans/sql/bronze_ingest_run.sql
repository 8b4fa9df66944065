WITH events AS (
    SELECT unnest(['air', 'weather']) AS feed, state, capital,
        0 AS response, 0 AS failure, 0 AS fetched, 0 AS earlier
    FROM locations
    UNION ALL
    SELECT feed, state, capital, 1, (reason IS NOT NULL)::INT, 0, 0 FROM judged_responses
    UNION ALL SELECT feed, state, capital, 0, 0, 1, 0 FROM response_items
    UNION ALL SELECT 'air', state, capital, 0, 0, 0, 1 FROM bronze_air
    UNION ALL SELECT 'weather', state, capital, 0, 0, 0, 1 FROM bronze_weather
)
SELECT
    feed, state, capital,
    sum(response)::BIGINT AS responses,
    sum(failure)::BIGINT AS failed,
    sum(fetched)::BIGINT AS rows_fetched,
    sum(fetched + earlier)::BIGINT AS rows_total
FROM events JOIN locations USING (state, capital)
GROUP BY ALL
