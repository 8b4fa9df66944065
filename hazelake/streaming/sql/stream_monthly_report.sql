SELECT
    capital, year, month, count(*) AS readings,
    avg(aqi) AS average_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
    first(geo_risk_zone ORDER BY occurrences DESC, geo_risk_zone) AS common_geo_risk_zone
FROM (
    SELECT *, count(*) OVER (PARTITION BY capital, year, month, geo_risk_zone) AS occurrences
    FROM valid_air
)
GROUP BY capital, year, month
