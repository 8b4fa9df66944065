WITH unlisted AS (
    SELECT state, capital, count(*) AS row_count, max(ingested_at) AS last_loaded
    FROM (
        SELECT state, capital, ingested_at FROM bronze_air
        UNION ALL
        SELECT state, capital, ingested_at FROM bronze_weather
    )
    ANTI JOIN locations USING (state, capital)
    GROUP BY ALL
)
SELECT
    u.state, u.capital,
    CASE
        WHEN lower(nfc_normalize(trim(u.capital))) = lower(nfc_normalize(trim(l.capital)))
            THEN 'misspelt'
        WHEN l.state IS NOT NULL THEN 'renamed'
        ELSE 'retired'
    END AS cause,
    l.state AS listed_state, l.capital AS listed_capital, row_count, last_loaded
FROM unlisted u
LEFT JOIN locations l
    ON lower(nfc_normalize(trim(u.state))) = lower(nfc_normalize(trim(l.state)))
QUALIFY 1 = row_number() OVER (PARTITION BY u.state, u.capital ORDER BY cause, l.state)
