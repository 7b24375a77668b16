-- Each business's ten best listed users who have not reviewed it.
WITH scorable AS (
    SELECT * FROM businesses JOIN business_factors USING (business_id)
),
scores AS (
    SELECT user_id, business_id,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM user_factors AS u, scorable AS b
)
SELECT
    business_id,
    (row_number() OVER (PARTITION BY business_id ORDER BY score DESC, user_id))::INT AS rec_rank,
    user_id,
    score
FROM scores
SEMI JOIN reviewers USING (user_id)
ANTI JOIN reviews USING (user_id, business_id)
QUALIFY rec_rank <= 10
