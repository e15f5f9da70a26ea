WITH holding AS (
    SELECT venueid, gigid, gigdate AS starts, max(offtime) AS ends
    FROM live_gig JOIN venue USING (venueid) JOIN performance USING (gigid)
    GROUP BY ALL HAVING ends > starts
),
arrival AS (
    SELECT a.*, count(*) AS holders, min(b.starts) = a.starts AS opens_block
    FROM holding a JOIN holding b ON a.venueid = b.venueid AND b.starts <= a.starts AND a.starts < b.ends
    GROUP BY a.venueid, a.gigid, a.starts, a.ends
)
SELECT venueid, block_start, max(ends) AS block_end, count(*) AS gigs, max(holders) AS peak, min(gigid) AS first_gigid
FROM (SELECT *, max(starts) FILTER (opens_block) OVER (PARTITION BY venueid ORDER BY starts) AS block_start
      FROM arrival)
GROUP BY ALL HAVING gigs > 1
