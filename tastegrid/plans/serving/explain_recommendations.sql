-- Each user's five best unreviewed businesses, with the liked business most similar to each.
WITH scorable AS (
    SELECT business_id, features::DOUBLE[] AS vector, sqrt(list_dot_product(vector, vector)) AS norm
    FROM businesses JOIN business_factors USING (business_id)
),
scores AS (
    SELECT user_id, b.*, list_dot_product(u.features::DOUBLE[], vector) AS score
    FROM user_factors AS u, scorable AS b
),
lists AS (
    SELECT *,
        (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id))::INT AS rec_rank
    FROM scores ANTI JOIN reviews USING (user_id, business_id)
    QUALIFY rec_rank <= 5
),
likes AS (
    SELECT DISTINCT user_id, business_id, vector, norm
    FROM reviews JOIN scorable USING (business_id)
    WHERE stars >= 4
),
reasons AS (
    SELECT user_id, rec_rank, l.business_id AS because_id,
        list_dot_product(r.vector, l.vector) / (r.norm * l.norm) AS similarity
    FROM lists AS r JOIN likes AS l USING (user_id)
    WHERE r.norm > 0 AND l.norm > 0
    QUALIFY row_number() OVER (
        PARTITION BY user_id, rec_rank ORDER BY round(similarity, 9) DESC, because_id
    ) = 1
)
SELECT user_id, rec_rank, business_id, score, because_id, similarity
FROM lists LEFT JOIN reasons USING (user_id, rec_rank)
