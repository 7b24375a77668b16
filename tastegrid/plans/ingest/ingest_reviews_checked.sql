-- Each review line's status, with the values of the valid ones.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE entity = 'review' AND regexp_matches(line, '\S')
),
fields AS (
    SELECT
        line_id,
        record,
        record ->> 'review_id' AS review_id,
        record ->> 'user_id' AS user_id,
        record ->> 'business_id' AS business_id,
        TRY_CAST((record -> 'stars')::VARCHAR AS DOUBLE) AS stars,
        record ->> 'date' AS date,
        json_type(record, ['review_id', 'user_id', 'business_id', 'text', 'date']) AS text_kinds,
        json_type(record, ['useful', 'funny', 'cool']) AS vote_kinds
    FROM lines
),
timed AS (
    SELECT *, CASE WHEN strftime(TRY_CAST(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
        THEN TRY_CAST(date AS TIMESTAMP) END AS time
    FROM fields
),
checked AS (
    SELECT *, CASE
        WHEN record IS NULL THEN 'malformed'
        WHEN NOT list_has_all(['VARCHAR', 'NULL'], text_kinds)
            OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'], vote_kinds)
            OR (stars IS NULL AND json_type(record, 'stars') <> 'NULL') THEN 'wrong_type'
        WHEN (review_id <> '' AND user_id <> '' AND business_id <> '') IS NOT TRUE THEN 'missing_id'
        WHEN (stars BETWEEN 1 AND 5) IS NOT TRUE THEN 'bad_stars'
        WHEN time IS NULL THEN 'bad_date'
        ELSE 'ok' END AS status
    FROM timed
)
SELECT line_id, status, review_id, user_id, business_id, stars, time AS reviewed_at
FROM checked WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM checked WHERE status <> 'ok'
