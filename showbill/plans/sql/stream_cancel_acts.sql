WITH changed AS (
    SELECT gigid, min(seq) FILTER (outcome <> 'REMOVED') AS cancelled_seq
    FROM cancelling WHERE outcome = 'REMOVED' OR outcome LIKE 'CANCEL%' GROUP BY gigid
),
remaining AS (
    SELECT gigid, count(*) AS sets FROM act_gig ANTI JOIN cancel_call USING (gigid, actid) GROUP BY gigid
)
SELECT gigid, coalesce(sets, 0) AS performances, cancelled_seq,
       CASE WHEN cancelled_seq IS NULL THEN gigstatus ELSE 'Cancelled' END AS gigstatus,
       CASE WHEN cancelled_seq IS NULL THEN 0 ELSE income END AS refund
FROM changed JOIN house USING (gigid) LEFT JOIN remaining USING (gigid)
