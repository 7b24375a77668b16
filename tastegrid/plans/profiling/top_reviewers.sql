-- The ten users with the most reviews.
SELECT (row_number() OVER (ORDER BY n DESC, user_id NULLS FIRST))::INT AS place, user_id, n
FROM (SELECT user_id, count(*) AS n FROM reviews GROUP BY user_id)
QUALIFY place <= 10
