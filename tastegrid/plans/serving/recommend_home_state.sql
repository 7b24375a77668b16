-- Each user's five best unreviewed businesses in their most visited state.
WITH scorable AS (
    SELECT * FROM businesses JOIN business_factors USING (business_id)
),
visits AS (
    SELECT user_id, state, count(DISTINCT business_id) AS visited
    FROM reviews JOIN businesses USING (business_id)
    WHERE state <> ''
    GROUP BY user_id, state
),
homes AS (
    SELECT * FROM visits
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY visited DESC, state) = 1
),
scores AS (
    SELECT user_id, state, business_id,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM homes JOIN user_factors AS u USING (user_id) JOIN scorable AS b USING (state)
)
SELECT
    user_id,
    state AS home_state,
    (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id))::INT AS rec_rank,
    business_id,
    score
FROM scores ANTI JOIN reviews USING (user_id, business_id)
QUALIFY rec_rank <= 5
