WITH loads AS (
    SELECT state, capital, ingested_at, max([latitude, longitude]) AS position
    FROM bronze_air
    GROUP BY ALL
),
moves AS (
    SELECT *, position IS DISTINCT FROM lag(position) OVER timeline AS moved
    FROM loads
    WINDOW timeline AS (PARTITION BY state, capital ORDER BY ingested_at)
),
stays AS (
    SELECT *, (count(*) FILTER (moved) OVER timeline)::INT AS version
    FROM moves
    WINDOW timeline AS (PARTITION BY state, capital ORDER BY ingested_at)
)
SELECT
    state, capital, version, position[1] AS latitude, position[2] AS longitude,
    count(*) AS readings, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
FROM valid_air JOIN stays USING (state, capital, ingested_at)
GROUP BY state, capital, version, position
