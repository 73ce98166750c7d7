-- Per topic partition: messages, offset range, missing offsets, time span, and messages older than the message at the next lower offset.
WITH per_offset AS (
    SELECT topic, partition, "offset", min(ts) AS ts, count(*) AS copies
    FROM topic_messages GROUP BY topic, partition, "offset"
), walked AS (
    SELECT *, lag(ts) OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev_ts FROM per_offset
)
SELECT topic, partition, CAST(sum(copies) AS BIGINT) AS n_messages, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS n_missing,
       min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(sum(CASE WHEN ts < prev_ts THEN copies ELSE 0 END) AS BIGINT) AS n_out_of_order
FROM walked GROUP BY topic, partition
