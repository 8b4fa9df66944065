WITH RECURSIVE peaks AS (
    SELECT state, capital, timestamp, max(aqi) AS aqi FROM valid_air WHERE alerts GROUP BY ALL
),
notices AS (
    SELECT state, capital, 1 AS notice_number, min(timestamp) AS timestamp
    FROM peaks
    GROUP BY state, capital
    UNION ALL
    SELECT state, capital, notice_number + 1, min(p.timestamp)
    FROM notices n JOIN peaks p USING (state, capital)
    WHERE p.timestamp >= n.timestamp + INTERVAL 6 HOUR
    GROUP BY state, capital, notice_number
)
SELECT state, capital, notice_number, timestamp, aqi
FROM notices JOIN peaks USING (state, capital, timestamp)
