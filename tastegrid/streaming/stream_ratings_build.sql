-- Each review of a listed user and business once, with their numeric ids.
WITH users AS (
    SELECT *, (row_number() OVER (ORDER BY user_id))::INT AS user_id_numeric FROM reviewers
),
listings AS (
    SELECT business_id, (row_number() OVER (ORDER BY business_id))::INT AS business_id_numeric
    FROM businesses
)
SELECT DISTINCT review_id, user_id, business_id, stars, user_id_numeric, business_id_numeric
FROM reviews JOIN users USING (user_id) JOIN listings USING (business_id)
