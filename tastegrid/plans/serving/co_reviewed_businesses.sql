-- Each business's five nearest by the Jaccard similarity of their raters.
WITH ratings AS (
    SELECT reviews.*
    FROM reviews
    JOIN reviewers USING (user_id)
    JOIN businesses USING (business_id)
    WHERE reviews.stars IS NOT NULL
),
raters AS (
    SELECT user_id, business_id, count(*) OVER (PARTITION BY business_id) AS size
    FROM (SELECT DISTINCT user_id, business_id FROM ratings)
),
pairs AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS shared,
        shared / (a.size + b.size - shared) AS jaccard
    FROM raters AS a JOIN raters AS b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id, a.size, b.size
    HAVING shared >= 2
)
SELECT
    business_id,
    (row_number() OVER (PARTITION BY business_id ORDER BY jaccard DESC, other_id))::INT AS sim_rank,
    other_id,
    shared,
    jaccard
FROM pairs
QUALIFY sim_rank <= 5
