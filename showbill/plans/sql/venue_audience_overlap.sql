WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY venueid) AS size
    FROM (SELECT DISTINCT venueid, customername, customeremail
          FROM ticket JOIN live_gig USING (gigid) JOIN venue USING (venueid))
)
SELECT a.venueid AS venueid_a, b.venueid AS venueid_b,
       count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audience a JOIN audience b USING (customername, customeremail)
WHERE a.venueid < b.venueid
GROUP BY a.venueid, b.venueid, a.size, b.size
