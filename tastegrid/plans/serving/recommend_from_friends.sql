-- Each user's five unreviewed businesses that most of their friends liked.
WITH friendships AS (
    SELECT DISTINCT user_id, trim(unnest(string_split(friends, ',')), ' ') AS friend_id
    FROM reviewers
    WHERE friends NOT IN ('', 'None')
),
likes AS (
    SELECT DISTINCT user_id AS friend_id, business_id
    FROM reviews SEMI JOIN reviewers USING (user_id) SEMI JOIN businesses USING (business_id)
    WHERE stars >= 4
),
votes AS (
    SELECT user_id, business_id, count(*) AS n_friends
    FROM friendships JOIN likes USING (friend_id)
    WHERE friend_id <> user_id
    GROUP BY user_id, business_id
)
SELECT
    user_id,
    (row_number() OVER (PARTITION BY user_id ORDER BY n_friends DESC, business_id))::INT
        AS rec_rank,
    business_id,
    n_friends
FROM votes ANTI JOIN reviews USING (user_id, business_id)
QUALIFY rec_rank <= 5
