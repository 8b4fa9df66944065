SELECT state, capital, date, aqi AS max_aqi, diseases, recommendation
FROM valid_air
QUALIFY 1 = row_number() OVER (PARTITION BY state, capital, date ORDER BY aqi DESC NULLS LAST)
