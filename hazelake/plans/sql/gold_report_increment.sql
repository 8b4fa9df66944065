WITH frames AS (
    SELECT
        capital, year, month, aqi, aqi > 300 OR risk_score > 60 AS alerts,
        avg(aqi) OVER w AS mean, max(aqi) OVER w AS peak, avg(risk_score) OVER w AS risk
    FROM environment
    WINDOW w AS (
        PARTITION BY capital
        ORDER BY date NULLS FIRST, timestamp, state, aqi NULLS FIRST, co NULLS FIRST,
            no2 NULLS FIRST, o3 NULLS FIRST, pm10 NULLS FIRST, pm25 NULLS FIRST, so2 NULLS FIRST,
            max_temp_c NULLS FIRST, min_temp_c NULLS FIRST, precipitation_mm NULLS FIRST,
            wind_speed_kmph NULLS FIRST
        ROWS 6 PRECEDING)
),
summaries AS (
    SELECT
        capital, coalesce(year * 100 + month, 0) AS period,
        count(*) AS rolling_rows, avg(mean) AS mean_rolling_aqi, avg(peak) AS mean_rolling_max_aqi,
        avg(risk) AS mean_rolling_risk_score, count(*) FILTER (alerts) AS alert_rows,
        avg(aqi) FILTER (alerts) AS mean_alert_aqi
    FROM frames
    GROUP BY ALL
),
delivered AS (
    SELECT coalesce(year(w.date) * 100 + month(w.date), 0)
    FROM valid_air a
    LEFT JOIN valid_weather w
        ON a.state = w.state AND a.capital = w.capital
        AND a.timestamp BETWEEN w.timestamp AND w.timestamp + INTERVAL 24 HOUR
    WHERE a.ingested_at >= TIMESTAMP '2024-02-01'
)
SELECT m.*, s.* EXCLUDE (capital, period), period IN (FROM delivered) AS touched
FROM monthly_report m
JOIN summaries s ON m.capital = s.capital AND coalesce(year * 100 + month, 0) = period
