SELECT gigid, time_bucket(INTERVAL 5 MINUTE, requested_at) - to_minutes(earlier) AS window_start,
       count(DISTINCT seq) AS requests, min(seq) AS first_seq
FROM booking_request, (VALUES (0), (5)) shifts (earlier)
WHERE gigid IS NOT NULL AND requested_at IS NOT NULL
GROUP BY ALL HAVING requests >= 10
