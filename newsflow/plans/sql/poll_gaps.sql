-- Neighbouring screener polls of a list (any status) more than 3600 seconds apart.
WITH p AS (
    SELECT list, poll_id, fetched_at,
           lag(poll_id) OVER w AS prev_poll_id, lag(fetched_at) OVER w AS prev_fetched_at
    FROM screener_polls
    WINDOW w AS (PARTITION BY list ORDER BY fetched_at, poll_id)
)
SELECT list, prev_poll_id, poll_id AS next_poll_id, prev_fetched_at AS gap_start, fetched_at AS gap_end,
       (epoch_us(fetched_at) - epoch_us(prev_fetched_at)) / 1000000.0 AS gap_seconds
FROM p
WHERE prev_poll_id IS NOT NULL AND (epoch_us(fetched_at) - epoch_us(prev_fetched_at)) / 1000000.0 > 3600
