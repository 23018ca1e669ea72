"""DuckDB reference SQL for the parts of the corpus queries expressible in plain SQL. Tests compare the results."""

# Select each page's host, path and longest matching rule. The verdict is null if no rule matches.
URL_VERDICTS = """
WITH rules(verdict, domain, start) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
located AS (
    SELECT page_id, split_part(split_part(rest, '#', 1), '?', 1) AS place
    FROM (SELECT *, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS rest FROM pages)
),
parsed AS (
    SELECT page_id,
           translate(split_part(place, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           place[length(host) + 1:] AS path
    FROM located
)
SELECT page_id, host, path, domain || start AS rule, verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
