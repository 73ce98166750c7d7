-- Nulls, empties, padding, non-ASCII values, distinct values and length per text column.
WITH v AS (
    UNPIVOT (SELECT _id, category, headline, summary, related, source, url, image, extra FROM news_docs)
    ON _id, category, headline, summary, related, source, url, image, extra INTO NAME "column" VALUE value
), n AS (SELECT count(*) AS n_rows FROM news_docs)
SELECT c."column", n.n_rows,
       n.n_rows - count(v.value) AS n_null,
       count(*) FILTER (WHERE v.value = '') AS n_empty,
       count(*) FILTER (WHERE v.value <> '' AND trim(v.value, ' 	
') <> v.value) AS n_padded,
       count(*) FILTER (WHERE regexp_matches(v.value, '[^\x00-\x7F]')) AS n_non_ascii,
       count(DISTINCT v.value) AS n_distinct,
       CAST(max(length(v.value)) AS INTEGER) AS max_length
FROM (SELECT unnest(['_id','category','headline','summary','related','source','url','image','extra']) AS "column") c
CROSS JOIN n LEFT JOIN v ON v."column" = c."column"
GROUP BY c."column", n.n_rows
