-- One row per non-blank business line.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE entity = 'business' AND regexp_matches(line, '\S')
)
SELECT
    (row_number() OVER (ORDER BY line_id))::INT AS business_id_numeric,
    record ->> 'business_id' AS business_id,
    record ->> 'name' AS name,
    record ->> 'address' AS address,
    record ->> 'city' AS city,
    record ->> 'state' AS state,
    TRY_CAST((record -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
    TRY_CAST((record -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
    TRY_CAST((record -> 'stars')::VARCHAR AS DOUBLE) AS stars,
    TRY_CAST((record -> 'review_count')::VARCHAR AS BIGINT) AS review_count,
    record ->> '$.attributes.wifi' AS wifi,
    CASE WHEN record IS NULL THEN line END AS corrupt_record
FROM lines
