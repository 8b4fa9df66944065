SELECT
    state, capital, latitude, longitude, sha256(state || '||' || capital) AS location_id,
    CASE WHEN min(ingested_at) < TIMESTAMP '2024-02-01' THEN 1 ELSE 2 END AS run_number
FROM valid_air
GROUP BY state, capital, latitude, longitude
