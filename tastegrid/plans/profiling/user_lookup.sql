-- Numeric id and name of the users who sent requests.
WITH users AS (
    SELECT *, (row_number() OVER (ORDER BY user_id))::INT AS user_id_numeric FROM reviewers
)
SELECT user_id, user_id_numeric, name FROM users SEMI JOIN rec_requests USING (user_id)
