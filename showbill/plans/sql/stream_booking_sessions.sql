WITH heard AS (
    SELECT DISTINCT seq, gigid, requested_at,
           translate(trim(customeremail, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM booking_request WHERE email <> '' AND requested_at IS NOT NULL
),
spaced AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY email ORDER BY requested_at) + INTERVAL 30 MINUTE
              AS after_silence
    FROM heard
)
SELECT email, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS requests,
       count(DISTINCT gigid) AS gigs
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY email ORDER BY requested_at) AS visit FROM spaced)
GROUP BY email, visit
