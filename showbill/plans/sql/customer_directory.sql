WITH favourite AS (
    SELECT customername, customeremail, first(venueid ORDER BY gigs DESC, venueid) AS favourite_venueid
    FROM (SELECT customername, customeremail, venueid, count(DISTINCT gigid) AS gigs
          FROM ticket JOIN live_gig USING (gigid) GROUP BY ALL)
    GROUP BY ALL
)
SELECT customername, customeremail, count(*) AS tickets, count(DISTINCT gigid) AS gigs, sum(cost)::BIGINT AS spend,
       min(gigdate) AS first_gigdate, max(gigdate) AS last_gigdate, favourite_venueid
FROM ticket LEFT JOIN live_gig USING (gigid) LEFT JOIN favourite USING (customername, customeremail)
GROUP BY ALL
