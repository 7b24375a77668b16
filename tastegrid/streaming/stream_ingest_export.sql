-- Every non-blank line, as a record with its key or as corrupt.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE regexp_matches(line, '\S')
),
keyed AS (
    SELECT *, CASE entity WHEN 'tip' THEN 'user' WHEN 'checkin' THEN 'business'
        ELSE entity END || '_id' AS field
    FROM lines
)
SELECT
    line_id,
    entity,
    record IS NULL AS is_corrupt,
    CASE WHEN json_type(record, field) = 'VARCHAR' THEN record ->> field END AS record_key
FROM keyed
