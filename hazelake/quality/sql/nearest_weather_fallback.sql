WITH needs AS (
    SELECT state, capital, date, max([latitude, longitude]) AS place
    FROM valid_air ANTI JOIN valid_weather USING (state, capital, date)
    GROUP BY ALL
),
offers AS (
    SELECT
        n.state, n.capital, date, w.state AS donor_state, w.capital AS donor_capital,
        round(2 * 6371000 * asin(least(1, sqrt(
            pow(sin(radians(latitude - place[1]) / 2), 2)
            + cos(radians(latitude)) * cos(radians(place[1]))
                * pow(sin(radians(longitude - place[2]) / 2), 2)))))::INT AS distance_m
    FROM needs n JOIN valid_weather w USING (date)
),
donors AS (
    SELECT * FROM offers
    WHERE distance_m <= 50000
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, capital, date ORDER BY distance_m, donor_state, donor_capital)
)
SELECT state, capital, date, donor_state, donor_capital, distance_m
FROM needs LEFT JOIN donors USING (state, capital, date)
