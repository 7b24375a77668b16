-- What filtering by state delivers before and after taking the top.
WITH scorable AS (
    SELECT * FROM businesses JOIN business_factors USING (business_id)
),
asked AS (
    SELECT request_id, user_id, count, nullif(state, '') AS wanted, features
    FROM rec_requests JOIN user_factors USING (user_id)
    WHERE count > 0 AND state <> ''
),
tops AS (
    SELECT request_id, wanted, business_id,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score,
        (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, business_id))::INT
            AS rec_rank
    FROM asked AS u, business_factors AS b
    QUALIFY rec_rank <= count
),
delivered AS (
    SELECT
        wanted AS state,
        count,
        least(count, (SELECT count(*) FROM scorable WHERE scorable.state = asked.wanted)) AS early,
        (
            SELECT count(*) FROM tops JOIN businesses USING (business_id)
            WHERE tops.request_id = asked.request_id AND businesses.state = tops.wanted
        ) AS late
    FROM asked
)
SELECT
    state,
    count(*) AS n_requests,
    sum(count)::BIGINT AS wanted,
    sum(early)::BIGINT AS delivered_before,
    sum(late)::BIGINT AS delivered_after,
    count(*) FILTER (late = 0) AS empty_after
FROM delivered
GROUP BY state
