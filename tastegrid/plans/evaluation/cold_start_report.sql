-- Held-out ratings per state, by which of their sides lack training ratings.
WITH ratings AS (
    SELECT reviews.*, businesses.state, ('0x' || md5(review_id)[:8])::BIGINT % 10 = 0 AS held_out
    FROM reviews
    JOIN reviewers USING (user_id)
    JOIN businesses USING (business_id)
    WHERE reviews.stars IS NOT NULL
),
tested AS (
    SELECT
        state,
        bool_and(held_out) OVER (PARTITION BY user_id) AS cold_user,
        bool_and(held_out) OVER (PARTITION BY business_id) AS cold_business
    FROM ratings
    QUALIFY held_out
)
SELECT
    state,
    count(*) AS test_rows,
    count(*) FILTER (NOT cold_user AND NOT cold_business) AS warm_rows,
    count(*) FILTER (cold_user AND NOT cold_business) AS cold_user_rows,
    count(*) FILTER (NOT cold_user AND cold_business) AS cold_business_rows,
    count(*) FILTER (cold_user AND cold_business) AS cold_both_rows
FROM tested
GROUP BY state
