-- News-feed requests per requested symbol and day: statuses, empty answers and articles returned.
WITH r AS (
    SELECT *, status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS ok
    FROM news_fetches
), idx AS (
    SELECT fetch_id, symbol, date_to, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i, body
    FROM r WHERE ok
), elems AS (
    SELECT fetch_id, symbol, date_to, json_extract(body, '$[' || i || ']') AS e FROM idx
), objs AS (
    SELECT symbol, date_to, CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$.id') AS BIGINT) END AS id
    FROM elems WHERE json_type(e) = 'OBJECT'
), arts AS (
    SELECT symbol, date_to, count(*) AS n_articles, count(DISTINCT id) AS distinct_articles FROM objs GROUP BY ALL
), reqs AS (
    SELECT symbol, date_to, count(*) AS n_requests, count(*) FILTER (WHERE ok) AS n_ok,
           count(*) FILTER (WHERE ok AND json_array_length(CASE WHEN ok THEN body END) = 0) AS n_empty,
           min(requested_at) AS first_request, max(requested_at) AS last_request
    FROM r GROUP BY ALL
)
SELECT q.symbol, q.date_to, q.n_requests, q.n_ok, q.n_requests - q.n_ok AS n_failed,
       coalesce(a.n_articles, 0) AS n_articles, q.n_empty, coalesce(a.distinct_articles, 0) AS distinct_articles,
       q.first_request, q.last_request
FROM reqs q LEFT JOIN arts a USING (symbol, date_to)
