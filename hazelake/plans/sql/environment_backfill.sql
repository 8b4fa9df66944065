SELECT * EXCLUDE (diseases, danger_level, risk_score, risk_level, recommendation, geo_risk_zone)
FROM environment
