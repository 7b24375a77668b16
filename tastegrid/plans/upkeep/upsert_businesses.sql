-- The business table after the delivery, and what happened to each row.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE entity = 'business' AND regexp_matches(line, '\S')
),
delivered AS (
    SELECT
        record ->> 'business_id' AS business_id,
        record ->> 'name' AS name,
        record ->> 'address' AS address,
        record ->> 'city' AS city,
        record ->> 'state' AS state,
        TRY_CAST((record -> 'stars')::VARCHAR AS DOUBLE) AS stars,
        TRY_CAST((record -> 'review_count')::VARCHAR AS BIGINT) AS review_count
    FROM lines
    WHERE json_type(record, 'business_id') = 'VARCHAR'
    QUALIFY line_id = max(line_id) OVER (PARTITION BY business_id)
),
listed AS (
    SELECT business_id, name, address, city, state, stars, review_count FROM businesses
)
SELECT delivered.*, CASE
    WHEN listed.business_id IS NULL THEN 'inserted'
    WHEN delivered IS NOT DISTINCT FROM listed THEN 'unchanged'
    ELSE 'updated' END AS outcome
FROM delivered LEFT JOIN listed ON delivered.business_id = listed.business_id
UNION ALL
SELECT *, 'unchanged' FROM listed ANTI JOIN delivered USING (business_id)
