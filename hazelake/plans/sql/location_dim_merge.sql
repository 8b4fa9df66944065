WITH known AS (
    SELECT state, capital, latitude, longitude
    FROM bronze_air
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, capital ORDER BY ingested_at DESC, latitude DESC, longitude DESC)
)
SELECT
    sha256(state || '||' || capital) AS location_id, state, capital,
    coalesce(l.latitude, k.latitude) AS latitude,
    coalesce(l.longitude, k.longitude) AS longitude,
    CASE
        WHEN k.latitude IS NULL THEN 'inserted'
        WHEN l.latitude IS NULL THEN 'retired'
        WHEN k.latitude <> l.latitude OR k.longitude <> l.longitude THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM known k FULL JOIN locations l USING (state, capital)
