-- Size, density and skew of the ratings, per state and overall.
WITH ratings AS (
    SELECT reviews.*, businesses.state
    FROM reviews
    JOIN reviewers USING (user_id)
    JOIN businesses USING (business_id)
    WHERE reviews.stars IS NOT NULL
),
scoped AS (
    SELECT 'state' AS scope, state, user_id, business_id, stars FROM ratings
    UNION ALL
    SELECT 'all', NULL, user_id, business_id, stars FROM ratings
),
counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY scope, state, user_id) AS user_rows,
        count(*) OVER (PARTITION BY scope, state, business_id) AS business_rows
    FROM scoped
)
SELECT
    scope,
    state,
    count(*) AS n_ratings,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT business_id) AS n_businesses,
    count(DISTINCT (user_id, business_id)) AS n_pairs,
    n_pairs / (n_users * n_businesses) AS density,
    count(*) FILTER (user_rows = 1) AS single_users,
    max(business_rows) / n_ratings AS top_business_share,
    avg(stars) AS mean_stars
FROM counted
GROUP BY scope, state
