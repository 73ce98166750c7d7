-- Per symbol, texts over 512 tokens and the tokens scoring ignores.
WITH d AS (
    SELECT nullif(upper(trim(related, ' 	
')), '') AS symbol, len(regexp_extract_all(lower(concat_ws(' ', headline, summary)), '[a-z]+')) AS n
    FROM news_docs
)
SELECT symbol, count(*) AS n_docs, count(*) FILTER (WHERE n > 512) AS n_over, max(n) AS max_tokens,
       CAST(sum(greatest(n - 512, 0)) AS BIGINT) AS tokens_dropped
FROM d GROUP BY symbol
