-- Articles, symbols and publication span per web domain of first stored copies.
WITH first_copy AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at, _id) AS rn,
               count(*) OVER (PARTITION BY id) AS n_copies
        FROM news_docs WHERE id IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT *, 1 AS n_copies FROM news_docs WHERE id IS NULL
), d AS (
    SELECT CASE WHEN url IS NULL OR strpos(url, '://') = 0 THEN NULL
                ELSE regexp_replace(lower(regexp_extract(substr(url, strpos(url, '://') + 3), '^([^/:?#]*)', 1)), '^www\.', '')
           END AS domain,
           nullif(upper(trim(related, ' 	
')), '') AS symbol, datetime
    FROM first_copy
)
SELECT domain, count(*) AS n_articles, count(DISTINCT symbol) AS n_symbols,
       min(datetime) FILTER (WHERE datetime > 0) AS first_seen, max(datetime) FILTER (WHERE datetime > 0) AS last_seen
FROM d GROUP BY domain
