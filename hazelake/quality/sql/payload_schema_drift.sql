WITH sections AS (
    SELECT DISTINCT feed, fetch_id, fetched_at, variables, section
    FROM parsed_responses
    WHERE json_type(section) = 'OBJECT'
),
members AS (
    SELECT *, json_extract(section, '/' || field) AS member
    FROM (SELECT *, unnest(json_keys(section)) AS field FROM sections)
)
SELECT
    feed, field,
    bool_or(field = 'time' OR list_contains(variables, field)) AS expected,
    count(*) AS responses_with,
    (SELECT count(*) FROM sections s WHERE s.feed = m.feed) - count(*) AS responses_without,
    coalesce(sum(json_array_length(member)), 0)::BIGINT AS elements,
    coalesce(sum(len(list_filter(json_type(member, '$[*]'), lambda t: t = 'NULL'))), 0)::BIGINT
        AS null_elements,
    min(fetched_at) AS first_seen
FROM members m
GROUP BY feed, field
