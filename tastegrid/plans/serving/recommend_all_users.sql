-- Each user's ten best businesses.
WITH scorable AS (
    SELECT * FROM businesses JOIN business_factors USING (business_id)
),
scores AS (
    SELECT user_id, business_id,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM user_factors AS u, scorable AS b
)
SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id))::INT AS rec_rank,
    business_id,
    score
FROM scores
QUALIFY rec_rank <= 10
