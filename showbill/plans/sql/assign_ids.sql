SELECT DISTINCT seq, (SELECT coalesce(max(ticketid), 0) FROM ticket) + dense_rank() OVER (ORDER BY seq) AS ticketid
FROM booking_request
