SELECT gigid, reason IS NOT NULL AS violated,
       CASE WHEN gigid IN (SELECT gigid FROM gig) THEN reason ELSE 'GIG NOT FOUND' END AS reason
FROM (SELECT gigid FROM booking_request UNION SELECT gigid FROM cancel_request)
LEFT JOIN first_reason USING (gigid)
WHERE gigid IS NOT NULL
