-- The stored model's error by state, year and user activity.
WITH ratings AS (
    SELECT reviews.*, businesses.state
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
),
timed AS (
    SELECT *, CASE WHEN strftime(TRY_CAST(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
        THEN TRY_CAST(date AS TIMESTAMP) END AS time
    FROM predicted
),
errors AS (
    SELECT *, prediction - stars AS error, count(*) OVER (PARTITION BY user_id) AS n FROM timed
),
segments AS (
    SELECT 'state' AS dimension, state AS segment, error FROM errors
    UNION ALL
    SELECT 'year', strftime(time, '%Y'), error FROM errors
    UNION ALL
    SELECT 'activity', CASE WHEN n >= 20 THEN '20+' WHEN n >= 5 THEN '5-19' ELSE '1-4' END, error
    FROM errors
)
SELECT
    dimension,
    segment,
    count(*) AS n_ratings,
    count(error) AS n_scored,
    sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae
FROM segments
GROUP BY dimension, segment
