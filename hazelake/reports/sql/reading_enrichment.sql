SELECT
    state, capital, raw_time AS timestamp, aqi,
    risk_score, risk_level, danger_level, recommendation, geo_risk_zone
FROM classified_air
