-- One row per non-blank tip line.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE entity = 'tip' AND regexp_matches(line, '\S')
)
SELECT
    record ->> 'user_id' AS user_id,
    record ->> 'business_id' AS business_id,
    record ->> 'text' AS text,
    record ->> 'date' AS date,
    TRY_CAST((record -> 'compliment_count')::VARCHAR AS BIGINT) AS compliment_count,
    CASE WHEN record IS NULL THEN line END AS corrupt_record
FROM lines
