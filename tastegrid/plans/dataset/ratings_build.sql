-- The reviews of listed users and businesses, with numeric ids.
WITH numbered AS (
    SELECT *, (row_number() OVER (ORDER BY review_id))::INT AS review_id_numeric FROM reviews
),
users AS (
    SELECT *, (row_number() OVER (ORDER BY user_id))::INT AS user_id_numeric FROM reviewers
),
listings AS (
    SELECT business_id, (row_number() OVER (ORDER BY business_id))::INT AS business_id_numeric
    FROM businesses
)
SELECT
    business_id, user_id, review_id_numeric, review_id, stars, user_id_numeric, business_id_numeric
FROM numbered JOIN users USING (user_id) JOIN listings USING (business_id)
