-- Failed screener polls per list, UTC hour and reason (status_<code>, or not_json for a 200 without one JSON object).
SELECT list, make_timestamptz((epoch_us(fetched_at) // 3600000000) * 3600000000) AS hour_start,
       CASE WHEN status <> 200 THEN 'status_' || status ELSE 'not_json' END AS reason, count(*) AS n_polls
FROM screener_polls
WHERE status <> 200 OR body IS NULL OR NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
GROUP BY ALL
