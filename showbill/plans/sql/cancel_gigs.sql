SELECT g.gigid, venueid, gigtitle, gigdate,
       CASE WHEN fallen.gigid IS NULL THEN g.gigstatus ELSE 'Cancelled' END AS gigstatus,
       fallen.gigid IS NOT NULL AND g.gigstatus <> 'Cancelled' AS changed
FROM gig g LEFT JOIN closer_withdraws fallen ON fallen.gigid = g.gigid
