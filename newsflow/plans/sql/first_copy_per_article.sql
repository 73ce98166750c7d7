-- The news collection reduced to the first stored copy of each article id.
WITH first_copy AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at, _id) AS rn,
               count(*) OVER (PARTITION BY id) AS n_copies
        FROM news_docs WHERE id IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT *, 1 AS n_copies FROM news_docs WHERE id IS NULL
)
SELECT _id, id, category, datetime, headline, summary, related, source, url, image, extra, ingested_at, n_copies FROM first_copy
