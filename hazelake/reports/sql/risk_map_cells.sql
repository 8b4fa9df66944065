SELECT
    date, cell_row, cell_col, count(*) AS readings,
    count(DISTINCT (state, capital)) AS location_count, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi,
    CASE WHEN avg_aqi < 50 THEN 'Safe' WHEN avg_aqi < 100 THEN 'Yellow'
        WHEN avg_aqi < 200 THEN 'Orange' ELSE 'Red' END AS geo_risk_zone
FROM indexed_air
GROUP BY date, cell_row, cell_col
