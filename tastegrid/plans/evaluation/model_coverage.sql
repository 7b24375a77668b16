-- How the listed, rated and modelled ids of each side overlap.
WITH ratings AS (
    SELECT reviews.*
    FROM reviews
    JOIN reviewers USING (user_id)
    JOIN businesses USING (business_id)
    WHERE reviews.stars IS NOT NULL
)
SELECT
    'user' AS side,
    count(l.user_id) AS listed,
    count(r.user_id) AS rated,
    count(features) AS in_model,
    count(r.user_id) FILTER (features IS NULL) AS rated_not_in_model,
    count(features) FILTER (l.user_id IS NULL) AS in_model_not_listed,
    count(*) FILTER (list_min(features) = 0 AND list_max(features) = 0) AS zero_vectors
FROM reviewers AS l
LEFT JOIN (SELECT DISTINCT user_id FROM ratings) AS r ON l.user_id = r.user_id
FULL JOIN user_factors AS f ON l.user_id = f.user_id
UNION ALL
SELECT
    'business' AS side,
    count(l.business_id) AS listed,
    count(r.business_id) AS rated,
    count(features) AS in_model,
    count(r.business_id) FILTER (features IS NULL) AS rated_not_in_model,
    count(features) FILTER (l.business_id IS NULL) AS in_model_not_listed,
    count(*) FILTER (list_min(features) = 0 AND list_max(features) = 0) AS zero_vectors
FROM businesses AS l
LEFT JOIN (SELECT DISTINCT business_id FROM ratings) AS r ON l.business_id = r.business_id
FULL JOIN business_factors AS f ON l.business_id = f.business_id
