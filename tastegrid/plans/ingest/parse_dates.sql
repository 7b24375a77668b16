-- The users' joining dates, where the text is exactly a date.
WITH parsed AS (
    SELECT user_id, member_since AS text,
        CASE WHEN strftime(TRY_CAST(member_since AS DATE), '%Y-%m-%d') = member_since
            THEN TRY_CAST(member_since AS DATE) END AS day
    FROM reviewers
)
SELECT user_id, day AS member_since, text IS NOT NULL AND day IS NULL AS failed FROM parsed
