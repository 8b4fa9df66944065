SELECT
    capital, hour(timestamp)::INT AS hour_of_day, count(*) AS readings, avg(aqi) AS avg_aqi,
    quantile_cont(aqi, 0.5) AS median_aqi, quantile_cont(aqi, 0.9) AS p90_aqi,
    avg((aqi >= 100)::INT) AS avoid_outdoors_share
FROM indexed_air
GROUP BY ALL
