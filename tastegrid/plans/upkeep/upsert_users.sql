-- The user table after the delivery, and what happened to each row.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE entity = 'user' AND regexp_matches(line, '\S')
),
delivered AS (
    SELECT
        record ->> 'user_id' AS user_id,
        record ->> 'name' AS name,
        TRY_CAST((record -> 'review_count')::VARCHAR AS BIGINT) AS review_count,
        record ->> 'member_since' AS member_since,
        record ->> 'friends' AS friends,
        TRY_CAST((record -> 'fans')::VARCHAR AS BIGINT) AS fans,
        TRY_CAST((record -> 'average_stars')::VARCHAR AS DOUBLE) AS average_stars
    FROM lines
    WHERE json_type(record, 'user_id') = 'VARCHAR'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
),
listed AS (
    SELECT user_id, name, review_count, member_since, friends, fans, average_stars FROM reviewers
)
SELECT delivered.*, CASE
    WHEN listed.user_id IS NULL THEN 'inserted'
    WHEN delivered IS NOT DISTINCT FROM listed THEN 'unchanged'
    ELSE 'updated' END AS outcome
FROM delivered LEFT JOIN listed ON delivered.user_id = listed.user_id
UNION ALL
SELECT *, 'unchanged' FROM listed ANTI JOIN delivered USING (user_id)
