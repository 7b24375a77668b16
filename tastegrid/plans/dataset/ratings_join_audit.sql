-- Reviews by whether their user and business are known.
SELECT
    CASE WHEN r.user_id IS NULL THEN 'missing' WHEN u.user_id IS NULL THEN 'unknown'
        ELSE 'known' END AS user_status,
    CASE WHEN r.business_id IS NULL THEN 'missing' WHEN b.business_id IS NULL THEN 'unknown'
        ELSE 'known' END AS business_status,
    count(*) AS n_rows,
    count(DISTINCT review_id) AS n_reviews,
    count(*) FILTER (r.stars IS NULL) AS null_stars,
    count(*) FILTER (r.stars < 1 OR r.stars > 5) AS odd_stars
FROM reviews AS r
LEFT JOIN reviewers AS u ON r.user_id = u.user_id
LEFT JOIN businesses AS b ON r.business_id = b.business_id
GROUP BY ALL
