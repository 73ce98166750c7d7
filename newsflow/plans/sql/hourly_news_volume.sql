-- Articles and distinct publishers per symbol and UTC hour, first stored copies.
WITH first_copy AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at, _id) AS rn,
               count(*) OVER (PARTITION BY id) AS n_copies
        FROM news_docs WHERE id IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT *, 1 AS n_copies FROM news_docs WHERE id IS NULL
)
SELECT nullif(upper(trim(related, ' 	
')), '') AS symbol, make_timestamptz((datetime - datetime % 3600) * 1000000) AS hour_start,
       count(*) AS n_articles, count(DISTINCT source) AS n_sources
FROM first_copy WHERE datetime > 0 AND nullif(upper(trim(related, ' 	
')), '') IS NOT NULL
GROUP BY ALL
