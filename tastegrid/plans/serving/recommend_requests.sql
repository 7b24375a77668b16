-- Each request's top businesses, filtered by state afterwards.
WITH dataset AS (
    SELECT * FROM reviews
    SEMI JOIN reviewers USING (user_id)
    SEMI JOIN businesses USING (business_id)
),
asked AS (
    SELECT request_id, user_id, count, nullif(state, '') AS wanted, features
    FROM rec_requests JOIN user_factors USING (user_id)
    WHERE count > 0 AND user_id IN (SELECT user_id FROM dataset)
),
tops AS (
    SELECT request_id, wanted, business_id,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score,
        (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, business_id))::INT
            AS rec_rank
    FROM asked AS u, business_factors AS b
    QUALIFY rec_rank <= count
)
SELECT request_id, rec_rank, business_id, score, name, stars, review_count, address, city, state
FROM tops JOIN businesses USING (business_id)
WHERE wanted IS NULL OR wanted = state
