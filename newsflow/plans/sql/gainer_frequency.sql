-- How often each symbol is listed by day_gainers polls: polls, days, first and last seen, best change.
WITH valid AS (
    SELECT poll_id, list, fetched_at, body FROM screener_polls
    WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), idx AS (
    SELECT v.*, unnest(range(CAST(json_array_length(body, '$.quotes') AS BIGINT))) AS i
    FROM valid v WHERE json_type(body, '$.quotes') = 'ARRAY'
), elems AS (
    SELECT poll_id, list, fetched_at, CAST(i + 1 AS INTEGER) AS position, json_extract(body, '$.quotes[' || i || ']') AS q FROM idx
), quotes AS (
    SELECT poll_id, list, fetched_at, position,
           CASE WHEN json_type(q, '$.symbol') = 'VARCHAR' THEN json_extract_string(q, '$.symbol') END AS symbol,
           CASE WHEN json_type(q, '$.regularMarketPrice') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(q, '$.regularMarketPrice') AS DOUBLE) END AS price,
           CASE WHEN json_type(q, '$.regularMarketChangePercent') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(q, '$.regularMarketChangePercent') AS DOUBLE) END AS change_pct
    FROM elems WHERE json_type(q) = 'OBJECT'
)
SELECT symbol, count(DISTINCT poll_id) AS n_polls, count(DISTINCT (DATE '1970-01-01' + CAST(floor(epoch_us(fetched_at) / 86400000000) AS INTEGER))) AS n_days,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, max(change_pct) AS best_change
FROM quotes WHERE list = 'day_gainers' AND symbol IS NOT NULL GROUP BY symbol
