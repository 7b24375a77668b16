-- Each request's best businesses within its state.
WITH scorable AS (
    SELECT * FROM businesses JOIN business_factors USING (business_id)
),
asked AS (
    SELECT request_id, user_id, count, nullif(state, '') AS wanted, features
    FROM rec_requests JOIN user_factors USING (user_id)
    WHERE count > 0
),
offers AS (
    SELECT request_id, user_id, count, b.*,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM asked AS u JOIN scorable AS b ON wanted IS NULL OR wanted = state
)
SELECT
    request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, business_id))::INT AS rec_rank,
    business_id, score, name, stars, review_count, address, city, state
FROM offers
QUALIFY rec_rank <= count
