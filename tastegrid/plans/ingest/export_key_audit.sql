-- Missing, repeated and new keys per file.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE regexp_matches(line, '\S')
),
keys AS (
    SELECT entity, count(*) AS n,
        CASE WHEN json_type(record, entity || '_id') = 'VARCHAR'
            THEN record ->> (entity || '_id') END AS id
    FROM lines
    WHERE record IS NOT NULL AND entity IN ('business', 'user', 'review', 'photo')
    GROUP BY ALL
),
listed AS (
    SELECT 'business' AS entity, business_id AS id FROM businesses
    UNION SELECT 'user', user_id FROM reviewers
    UNION SELECT 'review', review_id FROM reviews
    UNION SELECT 'photo', photo_id FROM photos
)
SELECT
    entity,
    sum(n)::BIGINT AS n_records,
    sum(if(keys.id IS NULL, n, 0))::BIGINT AS missing_keys,
    count(keys.id) AS distinct_keys,
    count(keys.id) FILTER (n > 1) AS repeated_keys,
    max(if(keys.id IS NULL, 0, n)) AS max_versions,
    count(keys.id) FILTER (listed.id IS NULL) AS new_keys
FROM keys LEFT JOIN listed USING (entity, id)
GROUP BY entity
