-- How often and how high each business stands in the users' top ten.
WITH scorable AS (
    SELECT * FROM businesses JOIN business_factors USING (business_id)
),
scores AS (
    SELECT user_id, business_id,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM user_factors AS u, scorable AS b
),
lists AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id))::INT AS place
    FROM scores
    QUALIFY place <= 10
)
SELECT
    business_id,
    state,
    count(place) AS n_lists,
    count(*) FILTER (place = 1) AS n_first,
    avg(place) AS mean_rank,
    n_lists / (SELECT nullif(count(*), 0) FROM user_factors) AS user_share
FROM businesses LEFT JOIN lists USING (business_id)
GROUP BY business_id, state
