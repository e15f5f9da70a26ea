SELECT venueid, genre, count(actid) AS feasible_acts, max(standardfee) AS highest_fee
FROM (SELECT DISTINCT venueid, genre FROM venue, act) LEFT JOIN feasible USING (venueid, genre)
WHERE EXISTS (SELECT 1 FROM ticket JOIN live_gig USING (gigid))
GROUP BY ALL
