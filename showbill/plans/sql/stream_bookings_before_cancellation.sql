SELECT b.seq AS booking_seq, gigid, first(c.seq ORDER BY c.requested_at, c.seq) AS cancel_seq,
       count(DISTINCT c.seq) AS matches
FROM booking_request b JOIN cancel_request c USING (gigid)
WHERE c.requested_at BETWEEN b.requested_at AND b.requested_at + INTERVAL 24 HOUR
GROUP BY ALL
