-- The ten busiest users' five best businesses in each state that they visited.
WITH scorable AS (
    SELECT * FROM businesses JOIN business_factors USING (business_id)
),
visits AS (
    SELECT user_id, state, count(DISTINCT business_id) AS visited
    FROM reviews JOIN businesses USING (business_id)
    WHERE state <> ''
    GROUP BY user_id, state
),
busiest AS (
    SELECT user_id, name AS user_name
    FROM reviewers LEFT JOIN reviews USING (user_id)
    GROUP BY user_id, name
    ORDER BY count(review_id) DESC, user_id
    LIMIT 10
),
scores AS (
    SELECT user_id, user_name, state, visited, business_id,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM busiest
    JOIN visits USING (user_id)
    JOIN user_factors AS u USING (user_id)
    JOIN scorable AS b USING (state)
)
SELECT
    user_id, user_name, state, visited,
    (row_number() OVER (PARTITION BY user_id, state ORDER BY score DESC, business_id))::INT
        AS rec_rank,
    business_id,
    score
FROM scores
QUALIFY rec_rank <= 5
