WITH engagement AS (
    SELECT actid, gigid, min(ontime) AS starts, max(offtime) AS ends
    FROM performance JOIN live_gig USING (gigid)
    GROUP BY ALL HAVING ends > starts
)
SELECT a.*, count(*) AS clashes
FROM engagement a
JOIN engagement b ON a.actid = b.actid AND a.gigid <> b.gigid AND a.starts < b.ends AND b.starts < a.ends
GROUP BY ALL
