-- Each business's mean over its users' latest ratings.
WITH timed AS (
    SELECT *, CASE WHEN strftime(TRY_CAST(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
        THEN TRY_CAST(date AS TIMESTAMP) END AS time
    FROM reviews
),
standing AS (
    SELECT * FROM timed SEMI JOIN businesses USING (business_id)
    WHERE user_id IS NOT NULL AND stars IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, business_id ORDER BY time DESC, review_id DESC
    ) = 1
)
SELECT business_id, count(*) AS n_raters, avg(stars) AS mean_stars, max(time) AS last_rated_at
FROM standing
GROUP BY business_id
