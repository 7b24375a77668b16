-- Held-out errors of the three mean predictors.
WITH ratings AS (
    SELECT reviews.*, ('0x' || md5(review_id)[:8])::BIGINT % 10 = 0 AS held_out
    FROM reviews
    JOIN reviewers USING (user_id)
    JOIN businesses USING (business_id)
    WHERE reviews.stars IS NOT NULL
),
means AS (
    SELECT
        stars,
        avg(stars) FILTER (NOT held_out) OVER () AS overall,
        avg(stars) FILTER (NOT held_out) OVER (PARTITION BY user_id) AS by_user,
        avg(stars) FILTER (NOT held_out) OVER (PARTITION BY business_id) AS by_business
    FROM ratings
    QUALIFY held_out
)
SELECT 'global_mean' AS predictor, count(*) AS test_rows, count(overall) AS scored_rows,
    sqrt(avg((overall - stars) ** 2)) AS rmse
FROM means
UNION ALL
SELECT 'user_mean', count(*), count(by_user), sqrt(avg((by_user - stars) ** 2))
FROM means
UNION ALL
SELECT 'business_mean', count(*), count(by_business), sqrt(avg((by_business - stars) ** 2))
FROM means
