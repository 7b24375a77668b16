-- One row per non-blank user line.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE entity = 'user' AND regexp_matches(line, '\S')
)
SELECT
    (row_number() OVER (ORDER BY line_id))::INT AS user_id_numeric,
    record ->> 'user_id' AS user_id,
    record ->> 'name' AS name,
    TRY_CAST((record -> 'review_count')::VARCHAR AS BIGINT) AS review_count,
    record ->> 'member_since' AS member_since,
    record ->> 'friends' AS friends,
    TRY_CAST((record -> 'average_stars')::VARCHAR AS DOUBLE) AS average_stars,
    CASE WHEN record IS NULL THEN line END AS corrupt_record
FROM lines
