-- Relations that the SQL definitions of the named queries build on.
WITH
typed_air AS (
    SELECT
        * EXCLUDE (timestamp),
        b.timestamp AS raw_time,
        CASE WHEN regexp_full_match(b.timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d')
                AND b.timestamp NOT LIKE '0000%'
            THEN try_strptime(b.timestamp, '%Y-%m-%dT%H:%M') END AS timestamp,
        round((
            (aqi / 500 * 0.35e0 + pm25 / 300 * 0.25e0 + pm10 / 500 * 0.15e0
                + co / 2000 * 0.15e0 + no2 / 400 * 0.10e0) * 100
        )::VARCHAR::DECIMAL(38, 22), 2)::VARCHAR::DOUBLE AS risk_score
    FROM bronze_air b
),
typed_weather AS (
    SELECT
        * EXCLUDE (date),
        b.date AS raw_time,
        CASE WHEN regexp_full_match(b.date, '\d{4}-\d\d-\d\d') AND b.date NOT LIKE '0000%'
            THEN try_strptime(b.date, '%Y-%m-%d')::DATE END AS date
    FROM bronze_weather b
),
classified_air AS (
    SELECT
        *,
        CASE WHEN aqi <= 100 THEN 1 WHEN aqi <= 150 THEN 2 WHEN aqi <= 200 THEN 3
            WHEN aqi <= 300 THEN 4 WHEN aqi > 300 THEN 5 ELSE 6 END AS danger_band,
        [{health_effects}][danger_band] AS diseases,
        ['Moderate', 'Unhealthy for Sensitive ', 'Unhealthy', 'Very Unhealthy', 'Hazardous',
            'Safe'][danger_band] AS danger_level,
        CASE WHEN risk_score < 20 THEN 'Low' WHEN risk_score < 40 THEN 'Moderate'
            WHEN risk_score < 60 THEN 'High' WHEN risk_score < 80 THEN 'Very High'
            ELSE 'Critical' END AS risk_level,
        CASE WHEN aqi < 50 THEN 'Safe' WHEN aqi < 100 THEN 'Moderate'
            WHEN aqi < 200 THEN 'Avoid prolonged outdoor exposure'
            ELSE 'Stay indore' END AS recommendation,
        CASE WHEN aqi < 50 THEN 'Safe' WHEN aqi < 100 THEN 'Yellow' WHEN aqi < 200 THEN 'Orange'
            ELSE 'Red' END AS geo_risk_zone,
        aqi > 300 OR risk_score > 60 AS alerts
    FROM typed_air
),
valid_air AS (
    SELECT
        *,
        timestamp::DATE AS date,
        year(timestamp)::INT AS year,
        month(timestamp)::INT AS month,
        day(timestamp)::INT AS day,
        date_trunc('hour', timestamp) AS clock_hour,
        floor(latitude * 4)::INT AS cell_row,
        floor(longitude * 4)::INT AS cell_col
    FROM classified_air
    WHERE timestamp IS NOT NULL
),
indexed_air AS (
    SELECT * FROM valid_air WHERE aqi IS NOT NULL
),
valid_weather AS (
    SELECT *, date::TIMESTAMP AS timestamp FROM typed_weather WHERE date IS NOT NULL
),
latest_air AS (
    SELECT * FROM valid_air
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, capital, timestamp
        ORDER BY ingested_at DESC, aqi DESC NULLS LAST, pm25 DESC NULLS LAST, pm10 DESC NULLS LAST,
            co DESC NULLS LAST, no2 DESC NULLS LAST, so2 DESC NULLS LAST, o3 DESC NULLS LAST)
),
latest_weather AS (
    SELECT * FROM valid_weather
    QUALIFY 1 = row_number() OVER (
        PARTITION BY state, capital, date
        ORDER BY ingested_at DESC, max_temp_c DESC NULLS LAST, min_temp_c DESC NULLS LAST,
            wind_speed_kmph DESC NULLS LAST, precipitation_mm DESC NULLS LAST)
),
environment AS (
    SELECT
        a.capital, a.state, w.date,
        year(w.date)::INT AS year, month(w.date)::INT AS month, day(w.date)::INT AS day,
        a.timestamp, a.latitude, a.longitude, aqi, co, no2, o3, pm10, pm25, so2,
        max_temp_c, min_temp_c, precipitation_mm, wind_speed_kmph,
        diseases, danger_level, risk_score, risk_level, recommendation, geo_risk_zone
    FROM valid_air a
    LEFT JOIN valid_weather w
        ON a.state = w.state AND a.capital = w.capital
        AND a.timestamp BETWEEN w.timestamp AND w.timestamp + INTERVAL 24 HOUR
),
monthly_report AS (
    WITH label_counts AS (
        SELECT capital, year, month, class, label, count(*) AS occurrences
        FROM environment
        UNPIVOT (label FOR class IN (danger_level, risk_level, recommendation, geo_risk_zone))
        GROUP BY ALL
    ),
    commonest AS (
        SELECT capital, year, month, class, first(label ORDER BY occurrences DESC, label) AS label
        FROM label_counts
        GROUP BY ALL
    )
    SELECT
        capital, year, month,
        avg(aqi) AS average_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
        avg(co) AS avg_co, max(co) AS max_co, min(co) AS min_co,
        avg(no2) AS avg_no2, max(no2) AS max_no2, min(no2) AS min_no2,
        avg(o3) AS avg_o3, max(o3) AS max_o3, min(o3) AS min_o3,
        avg(pm10) AS avg_pm10, max(pm10) AS max_pm10, min(pm10) AS min_pm10,
        avg(pm25) AS avg_pm25, max(pm25) AS max_pm25, min(pm25) AS min_pm25,
        avg(so2) AS avg_so2, max(so2) AS max_so2, min(so2) AS min_so2,
        avg(max_temp_c) AS avg_max_temp_c,
        max(max_temp_c) AS max_max_temp_c,
        min(max_temp_c) AS min_max_temp_c,
        avg(min_temp_c) AS avg_min_temp_c,
        max(min_temp_c) AS max_min_temp_c,
        min(min_temp_c) AS min_min_temp_c,
        avg(precipitation_mm) AS avg_precipitation_mm,
        max(precipitation_mm) AS max_precipitation_mm,
        min(precipitation_mm) AS min_precipitation_mm,
        avg(wind_speed_kmph) AS avg_wind_speed_kmph,
        max(wind_speed_kmph) AS max_wind_speed_kmph,
        min(wind_speed_kmph) AS min_wind_speed_kmph,
        max(label) FILTER (class = 'danger_level') AS common_danger_level,
        avg(risk_score) AS avg_risk_score,
        max(label) FILTER (class = 'risk_level') AS common_risk_level,
        max(label) FILTER (class = 'recommendation') AS common_recommendation,
        max(label) FILTER (class = 'geo_risk_zone') AS common_geo_risk_zone
    FROM (FROM environment UNION ALL BY NAME FROM commonest)
    GROUP BY capital, year, month
),
streamed_environment AS (
    SELECT * FROM environment
    WHERE date IS NOT NULL
        OR (timestamp + INTERVAL 10 MINUTE < (SELECT max(timestamp) FROM valid_air)
            AND timestamp + INTERVAL 10 MINUTE < (SELECT max(timestamp) FROM valid_weather))
),
first_run AS (
    SELECT
        (SELECT max(timestamp) FROM valid_air WHERE ingested_at < TIMESTAMP '2024-02-01') AS air,
        (SELECT max(timestamp) FROM valid_weather WHERE ingested_at < TIMESTAMP '2024-02-01')
            AS weather
),
first_watermark AS (
    SELECT coalesce(
        CASE WHEN air <= weather THEN air WHEN air > weather THEN weather END - INTERVAL 10 MINUTE,
        TIMESTAMP '-infinity')
    FROM first_run
),
kept_air AS (
    SELECT * FROM valid_air
    WHERE ingested_at < TIMESTAMP '2024-02-01' OR timestamp > (FROM first_watermark)
),
kept_weather AS (
    SELECT * FROM valid_weather
    WHERE ingested_at < TIMESTAMP '2024-02-01' OR timestamp > (FROM first_watermark)
),
restarted_environment AS (
    SELECT
        a.capital, a.state, w.date,
        year(w.date)::INT AS year, month(w.date)::INT AS month, day(w.date)::INT AS day,
        a.timestamp, a.latitude, a.longitude, aqi, co, no2, o3, pm10, pm25, so2,
        max_temp_c, min_temp_c, precipitation_mm, wind_speed_kmph, alerts
    FROM kept_air a
    LEFT JOIN kept_weather w
        ON a.state = w.state AND a.capital = w.capital
        AND a.timestamp BETWEEN w.timestamp AND w.timestamp + INTERVAL 24 HOUR
    WHERE w.date IS NOT NULL
        OR (a.timestamp + INTERVAL 10 MINUTE < (SELECT max(timestamp) FROM kept_air)
            AND a.timestamp + INTERVAL 10 MINUTE < (SELECT max(timestamp) FROM kept_weather))
),
all_responses AS (
    SELECT *, 'air' AS feed, 'hourly' AS section_name,
        ['european_aqi', 'pm2_5', 'pm10', 'carbon_monoxide', 'nitrogen_dioxide', 'sulphur_dioxide',
            'ozone'] AS variables
    FROM air_payloads
    UNION ALL
    SELECT *, 'weather', 'daily',
        ['temperature_2m_max', 'temperature_2m_min', 'wind_speed_10m_max', 'precipitation_sum']
    FROM weather_payloads
),
parsed_responses AS (
    SELECT
        *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.' || section_name) AS section
    FROM all_responses
),
judged_responses AS (
    SELECT
        *,
        CASE
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN json_type(section) IS DISTINCT FROM 'OBJECT' THEN 'no_section'
            WHEN json_type(section, '$.time') IS DISTINCT FROM 'ARRAY' THEN 'no_time'
            WHEN list_bool_or(list_transform(variables,
                    lambda v: json_type(section, '$.' || v) IS DISTINCT FROM 'ARRAY'))
                THEN 'missing_variable'
            WHEN list_min(list_transform(variables,
                    lambda v: json_array_length(section, '$.' || v)))
                    < json_array_length(section, '$.time')
                THEN 'short_array'
        END AS reason
    FROM parsed_responses
),
response_items AS (
    SELECT
        * EXCLUDE (times, arrays),
        times[item_index + 1] AS raw_time,
        list_transform(arrays, lambda a: a[item_index + 1]) AS measures
    FROM (
        SELECT
            feed, fetch_id, state, capital, latitude, longitude, fetched_at,
            json_extract_string(section, '$.time[*]') AS times,
            list_transform(variables,
                lambda v: TRY_CAST(json_extract(section, '$.' || v) AS DOUBLE[])) AS arrays,
            unnest(range(len(times)))::INT AS item_index
        FROM judged_responses
        WHERE reason IS NULL
    )
),
fetched_air AS (
    SELECT
        * EXCLUDE (measures),
        CASE WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d')
                AND raw_time NOT LIKE '0000%'
            THEN try_strptime(raw_time, '%Y-%m-%dT%H:%M') END AS timestamp,
        measures[1] AS aqi, measures[2] AS pm25, measures[3] AS pm10, measures[4] AS co,
        measures[5] AS no2, measures[6] AS so2, measures[7] AS o3
    FROM response_items
    WHERE feed = 'air'
),
fetched_weather AS (
    SELECT
        * EXCLUDE (measures),
        CASE WHEN regexp_full_match(raw_time, '\d{4}-\d\d-\d\d') AND raw_time NOT LIKE '0000%'
            THEN try_strptime(raw_time, '%Y-%m-%d') END AS timestamp,
        measures[1] AS max_temp_c, measures[2] AS min_temp_c, measures[3] AS wind_speed_kmph,
        measures[4] AS precipitation_mm
    FROM response_items
    WHERE feed = 'weather'
)
