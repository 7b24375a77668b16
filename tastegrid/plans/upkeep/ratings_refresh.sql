-- The difference between the dataset before the delivery and a rebuild after it.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE regexp_matches(line, '\S')
),
versions AS (
    SELECT review_id, user_id, business_id, stars, date, NULL::BIGINT AS line_id FROM reviews
    UNION ALL
    SELECT
        record ->> 'review_id',
        record ->> 'user_id',
        record ->> 'business_id',
        TRY_CAST((record -> 'stars')::VARCHAR AS DOUBLE),
        record ->> 'date',
        line_id
    FROM lines
    WHERE entity = 'review' AND json_type(record, 'review_id') = 'VARCHAR'
),
timed AS (
    SELECT *, CASE WHEN strftime(TRY_CAST(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
        THEN TRY_CAST(date AS TIMESTAMP) END AS time
    FROM versions
),
winners AS (
    SELECT * FROM timed
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY time DESC NULLS LAST, line_id DESC NULLS LAST
    ) = 1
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
earlier AS (
    SELECT DISTINCT review_id, user_id, business_id, stars FROM reviews
    SEMI JOIN reviewers USING (user_id)
    SEMI JOIN businesses USING (business_id)
),
rebuilt AS (
    SELECT review_id, user_id, business_id, stars FROM winners
    WHERE user_id IN (SELECT id FROM ids WHERE entity = 'user')
        AND business_id IN (SELECT id FROM ids WHERE entity = 'business')
)
SELECT
    review_id,
    if(review_id IN (SELECT review_id FROM earlier), 'changed', 'added') AS outcome,
    user_id,
    business_id,
    stars
FROM (FROM rebuilt EXCEPT FROM earlier)
UNION ALL
SELECT review_id, 'removed', user_id, business_id, stars
FROM earlier ANTI JOIN rebuilt USING (review_id)
