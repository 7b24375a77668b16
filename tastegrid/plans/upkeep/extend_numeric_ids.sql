-- Listed ids in ascending order, then delivered ones in order of arrival.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE regexp_matches(line, '\S')
),
ids AS (
    SELECT 'user' AS entity, user_id AS id, NULL::BIGINT AS line_id FROM reviewers
    UNION ALL
    SELECT 'business', business_id, NULL FROM businesses
    UNION ALL
    SELECT entity, record ->> (entity || '_id'), line_id
    FROM lines
    WHERE entity IN ('user', 'business') AND json_type(record, entity || '_id') = 'VARCHAR'
),
arrivals AS (
    SELECT entity, id, CASE WHEN count(line_id) = count(*) THEN min(line_id) END AS first_line
    FROM ids
    GROUP BY entity, id
)
SELECT
    entity,
    id,
    (row_number() OVER (PARTITION BY entity ORDER BY first_line NULLS FIRST, id))::INT
        AS id_numeric,
    first_line IS NOT NULL AS is_new
FROM arrivals
