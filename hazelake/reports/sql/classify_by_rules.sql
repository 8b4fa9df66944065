WITH labelled AS (
    SELECT
        capital, scheme, measure,
        first(label ORDER BY rule_id) FILTER (
            value IS NOT NULL
            AND (upper_bound IS NULL OR value < upper_bound OR (value = upper_bound AND inclusive))
        ) AS label
    FROM (SELECT *, row_number() OVER () AS reading FROM bronze_air)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (aqi, pm25, pm10, co, no2, so2, o3))
    JOIN band_rules USING (measure)
    GROUP BY reading, capital, scheme, measure
)
SELECT *, count(*) AS readings FROM labelled GROUP BY ALL
