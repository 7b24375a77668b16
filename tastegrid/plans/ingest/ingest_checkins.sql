-- One row per non-blank checkin line.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE entity = 'checkin' AND regexp_matches(line, '\S')
)
SELECT
    record ->> 'business_id' AS business_id,
    record ->> 'date' AS date,
    CASE WHEN record IS NULL THEN line END AS corrupt_record
FROM lines
