-- Each business's five nearest in its state, by cosine.
WITH vectors AS (
    SELECT business_id, state, features::DOUBLE[] AS vector
    FROM businesses JOIN business_factors USING (business_id)
    WHERE state <> '' AND list_dot_product(vector, vector) > 0
),
pairs AS (
    SELECT a.business_id, b.business_id AS other_id,
        list_cosine_similarity(a.vector, b.vector) AS similarity
    FROM vectors AS a JOIN vectors AS b ON a.state = b.state AND a.business_id <> b.business_id
)
SELECT
    business_id,
    (row_number() OVER (
        PARTITION BY business_id ORDER BY round(similarity, 9) DESC, other_id
    ))::INT AS sim_rank,
    other_id,
    similarity
FROM pairs
QUALIFY sim_rank <= 5
