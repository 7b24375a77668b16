-- One row per non-blank review line.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE entity = 'review' AND regexp_matches(line, '\S')
)
SELECT
    (row_number() OVER (ORDER BY line_id))::INT AS review_id_numeric,
    record ->> 'review_id' AS review_id,
    record ->> 'user_id' AS user_id,
    record ->> 'business_id' AS business_id,
    TRY_CAST((record -> 'stars')::VARCHAR AS DOUBLE) AS stars,
    record ->> 'text' AS text,
    record ->> 'date' AS date,
    CASE WHEN record IS NULL THEN line END AS corrupt_record
FROM lines
