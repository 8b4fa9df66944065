WITH addresses AS (
    SELECT
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules (rule, pattern, verdict, on_host, on_path) AS (
    SELECT site || prefix, NULL, verdict, '(^|\.)' || regexp_escape(site) || '$', '^' || prefix
    FROM (
        VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
            ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    ) sites (site, prefix, verdict)
    UNION ALL
    SELECT NULL, '*^' || word || '^*', 'block', '(^|[^a-z0-9])' || word || '($|[^a-z0-9])', ''
    FROM unnest(['bets', 'betting', 'casino', 'gambling', 'poker', 'adult', 'porn', 'xxx', 'pills',
        'viagra', 'spam', 'ads', 'adserver']) words (word)
    UNION ALL
    SELECT NULL, pattern, 'block', '', on_path
    FROM (
        VALUES ('*/wp-admin^', '^/wp-admin($|[^A-Za-z0-9])'),
            ('*/wp-login^', '^/wp-login($|[^A-Za-z0-9])'),
            ('*/*^checkout/', '[^A-Za-z0-9]checkout/'),
            ('*/*^unsubscribe^', '[^A-Za-z0-9]unsubscribe($|[^A-Za-z0-9])')
    ) paths (pattern, on_path)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict, pattern
FROM addresses
LEFT JOIN rules ON regexp_matches(host, on_host) AND regexp_matches(path, on_path)
QUALIFY 1 = row_number() OVER (
    PARTITION BY page_id ORDER BY length(rule) DESC NULLS LAST, length(pattern) DESC, pattern DESC)
