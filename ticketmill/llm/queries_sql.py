"""DuckDB implementations of the queries that can be expressed entirely in SQL."""

EXACT_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), grouped AS (
    SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size, sha256(content) AS text_sha256
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM grouped
"""

URL_FILTER = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           host || regexp_extract(coalesce(url, ''), '(?s)://[^/?#]*(.*)', 1) AS address
    FROM (SELECT page_id, url FROM pages)
), sites(site, section, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), keywords(pattern, regex) AS (
    VALUES ('||casino^', '^([^/?#]*\.)?casino([^A-Za-z0-9]|$)'), ('^casino^', '[^A-Za-z0-9]casino([^A-Za-z0-9]|$)'),
           ('-bets.', '-bets\.'), ('-pills.', '-pills\.'), ('||adult^', '^([^/?#]*\.)?adult([^A-Za-z0-9]|$)'),
           ('||porn^', '^([^/?#]*\.)?porn([^A-Za-z0-9]|$)'), ('^xxx^', '[^A-Za-z0-9]xxx([^A-Za-z0-9]|$)'),
           ('||ads^', '^([^/?#]*\.)?ads([^A-Za-z0-9]|$)'), ('/ads/', '/ads/'),
           ('/banner/*.gif^', '(?s)/banner/.*\.gif([^A-Za-z0-9]|$)'), ('||spam^', '^([^/?#]*\.)?spam([^A-Za-z0-9]|$)'),
           ('/wp-login.php^', '/wp-login\.php([^A-Za-z0-9]|$)'), ('^sessionid=', '[^A-Za-z0-9]sessionid=')
), matched AS (
    SELECT *,
           (SELECT arg_max(site || section, length(site || section)) FROM sites
            WHERE (host = site OR ends_with(host, '.' || site)) AND starts_with(path, section)) AS rule,
           (SELECT first(pattern ORDER BY length(pattern) DESC, pattern DESC) FROM keywords
            WHERE regexp_matches(address, regex)) AS keyword
    FROM parts
)
SELECT page_id, host, path, rule,
       coalesce(verdict, CASE WHEN keyword IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       coalesce('||' || rule, keyword) AS pattern
FROM matched LEFT JOIN sites ON rule = site || section
"""
