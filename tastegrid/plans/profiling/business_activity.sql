-- Reviews, tips, photos and check-ins per business, each counted once.
WITH reviewed AS (
    SELECT business_id, count(*) AS n, count(DISTINCT user_id) AS users, avg(stars) AS mean_stars
    FROM (SELECT DISTINCT * FROM reviews)
    GROUP BY business_id
),
entries AS (
    SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS entry FROM checkins
),
timed AS (
    SELECT *, CASE WHEN strftime(TRY_CAST(entry AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = entry
        THEN TRY_CAST(entry AS TIMESTAMP) END AS time
    FROM entries
)
SELECT
    b.business_id,
    coalesce(n, 0) AS n_reviews,
    coalesce(users, 0) AS n_reviewers,
    mean_stars,
    stars - mean_stars AS stars_gap,
    (SELECT count(DISTINCT tips) FROM tips WHERE business_id = b.business_id) AS n_tips,
    (SELECT count(*) FROM photos WHERE business_id = b.business_id) AS n_photos,
    (SELECT count(DISTINCT time) FROM timed WHERE business_id = b.business_id) AS n_checkins
FROM businesses AS b LEFT JOIN reviewed USING (business_id)
