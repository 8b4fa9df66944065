SELECT DISTINCT date, timestamp, sha256(state || '||' || capital) AS date_id
FROM environment
