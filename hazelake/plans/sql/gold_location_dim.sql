SELECT DISTINCT state, capital, latitude, longitude, sha256(state || '||' || capital) AS location_id
FROM valid_air
