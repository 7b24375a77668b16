-- Each delivered user line's number, reviews and reviewed businesses per state.
WITH lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE regexp_matches(line, '\S')
),
users AS (
    SELECT
        (row_number() OVER (ORDER BY line_id))::INT AS user_id_numeric,
        record ->> 'user_id' AS user_id,
        record ->> 'name' AS name
    FROM lines WHERE entity = 'user'
),
listings AS (
    SELECT record ->> 'business_id' AS business_id, record ->> 'state' AS state
    FROM lines WHERE entity = 'business'
),
written AS (
    SELECT record ->> 'user_id' AS user_id, record ->> 'business_id' AS business_id
    FROM lines WHERE entity = 'review'
),
totals AS (
    SELECT user_id, count(*) AS n_reviews FROM written GROUP BY user_id
),
visits AS (
    SELECT user_id, state, count(*) AS n_businesses
    FROM (SELECT DISTINCT * FROM written) JOIN listings USING (business_id)
    GROUP BY user_id, state
)
SELECT
    user_id_numeric,
    user_id,
    name,
    coalesce(n_reviews, 0) AS n_reviews,
    state,
    coalesce(n_businesses, 0) AS n_businesses
FROM users LEFT JOIN totals USING (user_id) LEFT JOIN visits USING (user_id)
WHERE user_id IS NOT NULL
