-- Symbol-days whose first-copy article count exceeds 3 times the trailing 7-day mean (and 5).
WITH first_copy AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at, _id) AS rn,
               count(*) OVER (PARTITION BY id) AS n_copies
        FROM news_docs WHERE id IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT *, 1 AS n_copies FROM news_docs WHERE id IS NULL
), counts AS (
    SELECT nullif(upper(trim(related, ' 	
')), '') AS symbol, (DATE '1970-01-01' + CAST(floor(datetime / 86400) AS INTEGER)) AS day, count(*) AS n_articles
    FROM first_copy WHERE datetime > 0 AND nullif(upper(trim(related, ' 	
')), '') IS NOT NULL GROUP BY ALL
), based AS (
    SELECT c.symbol, c.day, c.n_articles,
           coalesce((SELECT sum(p.n_articles) FROM counts p WHERE p.symbol = c.symbol AND p.day >= c.day - 7 AND p.day < c.day), 0) / 7.0 AS baseline
    FROM counts c
)
SELECT symbol, day, n_articles, baseline FROM based WHERE n_articles >= 5 AND n_articles > 3.0 * baseline
