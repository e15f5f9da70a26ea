SELECT ticketid, gigid, CASE WHEN turn > capacity THEN NULL ELSE turn END AS seat
FROM (SELECT *, row_number() OVER (PARTITION BY gigid ORDER BY ticketid) AS turn FROM ticket)
JOIN house USING (gigid)
