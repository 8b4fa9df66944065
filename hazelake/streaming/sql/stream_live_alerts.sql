SELECT
    state, capital,
    coalesce(l.latitude, a.latitude) AS latitude,
    coalesce(l.longitude, a.longitude) AS longitude,
    l.latitude IS NOT NULL AS listed,
    timestamp, aqi, risk_score,
    CASE WHEN aqi > 300 AND risk_score > 60 THEN 'both' WHEN aqi > 300 THEN 'aqi'
        ELSE 'risk_score' END AS cause
FROM valid_air a LEFT JOIN locations l USING (state, capital)
WHERE alerts
