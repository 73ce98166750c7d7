-- Storage delay per UTC publication day and symbol, every stored copy counted.
WITH d AS (
    SELECT (DATE '1970-01-01' + CAST(floor(datetime / 86400) AS INTEGER)) AS day, nullif(upper(trim(related, ' 	
')), '') AS symbol, epoch_us(ingested_at) // 1000000 - datetime AS delay
    FROM news_docs WHERE datetime > 0 AND nullif(upper(trim(related, ' 	
')), '') IS NOT NULL
)
SELECT day, symbol, count(*) AS n_docs, count(*) FILTER (WHERE delay > 86400) AS n_late, max(delay) AS max_delay,
       CAST(quantile_disc(delay, 0.5) AS BIGINT) AS median_delay
FROM d GROUP BY day, symbol
