-- The newest version of every review, and where it came from.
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
)
SELECT review_id, user_id, business_id, stars, date, CASE
    WHEN review_id NOT IN (SELECT review_id FROM reviews) THEN 'inserted'
    WHEN line_id IS NOT NULL THEN 'replaced'
    ELSE 'kept' END AS outcome
FROM winners
