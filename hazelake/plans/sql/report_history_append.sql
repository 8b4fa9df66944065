WITH reported AS (
    SELECT
        run_number, a.capital, year(w.date)::INT AS year, month(w.date)::INT AS month,
        aqi, risk_score, geo_risk_zone, alerts,
        count(*) OVER (
            PARTITION BY run_number, a.capital, year(w.date), month(w.date), geo_risk_zone
        ) AS zone_rows
    FROM valid_air a
    JOIN (VALUES (1), (2)) runs (run_number)
        ON run_number = 2 OR a.ingested_at < TIMESTAMP '2024-02-01'
    LEFT JOIN valid_weather w
        ON a.state = w.state AND a.capital = w.capital
        AND a.timestamp BETWEEN w.timestamp AND w.timestamp + INTERVAL 24 HOUR
)
SELECT
    run_number, capital, year, month,
    avg(aqi) AS average_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
    avg(risk_score) AS avg_risk_score,
    first(geo_risk_zone ORDER BY zone_rows DESC, geo_risk_zone) AS common_geo_risk_zone,
    count(*) AS rolling_rows, count(*) FILTER (alerts) AS alert_rows
FROM reported
GROUP BY ALL
