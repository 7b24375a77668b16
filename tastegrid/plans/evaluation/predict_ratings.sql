-- The stored model's prediction for each dataset row that it can score.
WITH dataset AS (
    SELECT * FROM reviews
    SEMI JOIN reviewers USING (user_id)
    SEMI JOIN businesses USING (business_id)
),
predicted AS (
    SELECT dataset.*, list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS prediction
    FROM dataset
    JOIN user_factors AS u USING (user_id)
    JOIN business_factors AS b USING (business_id)
)
SELECT review_id, user_id, business_id, stars, prediction FROM predicted
