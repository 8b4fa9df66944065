WITH times AS (
    SELECT
        state, capital, timestamp, count(*) AS copies,
        timestamp > lag(timestamp) OVER (PARTITION BY state, capital ORDER BY timestamp)
            + INTERVAL 3 HOUR AS follows_silence
    FROM valid_air
    GROUP BY state, capital, timestamp
),
spells AS (
    SELECT *, count(*) FILTER (follows_silence)
        OVER (PARTITION BY state, capital ORDER BY timestamp) AS spell
    FROM times
)
SELECT
    state, capital, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
    sum(copies)::BIGINT AS readings
FROM spells
GROUP BY state, capital, spell
HAVING last_seen + INTERVAL 3 HOUR <= (SELECT max(timestamp) - INTERVAL 10 MINUTE FROM valid_air)
