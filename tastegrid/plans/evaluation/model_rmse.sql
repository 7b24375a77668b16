-- The stored model's error and coverage.
WITH ratings AS (
    SELECT reviews.*
    FROM reviews
    JOIN reviewers USING (user_id)
    JOIN businesses USING (business_id)
    WHERE reviews.stars IS NOT NULL
),
predicted AS (
    SELECT ratings.*, list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS prediction
    FROM ratings
    LEFT JOIN user_factors AS u USING (user_id)
    LEFT JOIN business_factors AS b USING (business_id)
)
SELECT
    count(*) AS n_ratings,
    count(prediction) AS n_scored,
    n_scored / nullif(n_ratings, 0) AS coverage,
    sqrt(avg((prediction - stars) ** 2)) AS rmse
FROM predicted
