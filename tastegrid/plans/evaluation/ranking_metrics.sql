-- Precision, recall and NDCG of the stored model's lists.
WITH ratings AS (
    SELECT reviews.*, ('0x' || md5(review_id)[:8])::BIGINT % 10 = 0 AS held_out
    FROM reviews
    JOIN reviewers USING (user_id)
    JOIN businesses USING (business_id)
    WHERE reviews.stars IS NOT NULL
),
scorable AS (
    SELECT * FROM businesses JOIN business_factors USING (business_id)
),
scores AS (
    SELECT user_id, business_id,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM user_factors AS u, scorable AS b
),
lists AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id))::INT AS place
    FROM scores ANTI JOIN (FROM ratings WHERE NOT held_out) USING (user_id, business_id)
),
relevant AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY place) AS ideal_place
    FROM lists SEMI JOIN (FROM ratings WHERE held_out AND stars >= 4) USING (user_id, business_id)
),
cutoffs AS (
    SELECT unnest([5, 10]) AS k
),
per_user AS (
    SELECT
        k,
        user_id,
        count(*) FILTER (place <= k) AS hits,
        count(*) AS wanted,
        sum(if(place <= k, 1 / log2(place + 1), 0)) AS gain,
        sum(if(ideal_place <= k, 1 / log2(ideal_place + 1), 0)) AS ideal_gain
    FROM relevant, cutoffs
    GROUP BY k, user_id
)
SELECT
    k,
    count(user_id) AS n_users,
    avg(hits / k) AS precision_at_k,
    avg(hits / wanted) AS recall_at_k,
    avg(gain / ideal_gain) AS ndcg_at_k
FROM cutoffs LEFT JOIN per_user USING (k)
GROUP BY k
