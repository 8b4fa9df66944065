WITH loads AS (
    SELECT state, capital, ingested_at, max([latitude, longitude]) AS place
    FROM bronze_air
    GROUP BY ALL
),
moves AS (
    SELECT * FROM loads
    QUALIFY place IS DISTINCT FROM
        lag(place) OVER (PARTITION BY state, capital ORDER BY ingested_at)
)
SELECT
    sha256(state || '||' || capital) AS location_id,
    (row_number() OVER w)::INT AS version,
    state, capital, place[1] AS latitude, place[2] AS longitude,
    ingested_at AS valid_from,
    lead(ingested_at) OVER w AS valid_to,
    lead(ingested_at) OVER w IS NULL AS is_current
FROM moves
WINDOW w AS (PARTITION BY state, capital ORDER BY ingested_at)
