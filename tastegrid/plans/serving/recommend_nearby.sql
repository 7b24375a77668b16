-- Each user's five best businesses within 5 km of the one reviewed last.
WITH located AS (
    SELECT business_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM businesses
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
timed AS (
    SELECT *, CASE WHEN strftime(TRY_CAST(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
        THEN TRY_CAST(date AS TIMESTAMP) END AS time
    FROM reviews
),
anchors AS (
    SELECT user_id, business_id AS anchor_id, lat, lon, features
    FROM timed JOIN located USING (business_id) JOIN user_factors USING (user_id)
    WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time DESC, business_id) = 1
),
scores AS (
    SELECT user_id, anchor_id, business_id,
        2 * 6371 * asin(sqrt(least(1, sin((b.lat - u.lat) / 2) ** 2
            + cos(u.lat) * cos(b.lat) * sin((b.lon - u.lon) / 2) ** 2))) AS distance_km,
        list_dot_product(u.features::DOUBLE[], b.features::DOUBLE[]) AS score
    FROM anchors AS u, (FROM located JOIN business_factors USING (business_id)) AS b
    WHERE business_id <> anchor_id AND distance_km <= 5
)
SELECT
    user_id,
    anchor_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, business_id))::INT AS rec_rank,
    business_id,
    distance_km,
    score
FROM scores
QUALIFY rec_rank <= 5
