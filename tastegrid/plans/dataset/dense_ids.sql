-- Each entity's distinct ids, numbered in ascending order.
WITH ids AS (
    SELECT 'business' AS entity, business_id AS id FROM businesses
    UNION ALL SELECT 'user', user_id FROM reviewers
    UNION ALL SELECT 'review', review_id FROM reviews
    UNION ALL SELECT 'photo', photo_id FROM photos
)
SELECT
    entity,
    id,
    (row_number() OVER (PARTITION BY entity ORDER BY id))::INT AS id_numeric,
    count(*) AS n_rows
FROM ids
GROUP BY entity, id
