-- One row per non-blank photo line.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE entity = 'photo' AND regexp_matches(line, '\S')
)
SELECT
    (row_number() OVER (ORDER BY line_id))::INT AS photo_id_numeric,
    record ->> 'photo_id' AS photo_id,
    record ->> 'business_id' AS business_id,
    record ->> 'caption' AS caption,
    record ->> 'label' AS label,
    CASE WHEN record IS NULL THEN line END AS corrupt_record
FROM lines
