SELECT gigid, reason IS NOT NULL AS violated, reason FROM live_gig LEFT JOIN first_reason USING (gigid)
