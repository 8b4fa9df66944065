SELECT * FROM environment WHERE aqi > 300 OR risk_score > 60
