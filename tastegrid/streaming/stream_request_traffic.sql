-- Requests per clock hour.
WITH checked AS (
    SELECT *, user_id IS NULL OR coalesce(count, 0) <= 0 AS bad
    FROM rec_requests LEFT JOIN user_factors USING (user_id)
)
SELECT
    date_trunc('hour', requested_at) AS hour_start,
    count(*) AS n_requests,
    count(DISTINCT user_id) AS n_users,
    count(*) FILTER (state <> '') AS n_with_state,
    count(*) FILTER (bad) AS n_bad,
    count(*) FILTER (NOT bad AND features IS NULL) AS n_cold
FROM checked
GROUP BY hour_start
