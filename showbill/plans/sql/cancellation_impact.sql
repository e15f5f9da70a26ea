WITH withdrawal AS (
    SELECT gigid, actid, bool_or(slot = slots) AS closes FROM bill SEMI JOIN live_gig USING (gigid) GROUP BY ALL
),
remaining AS (
    SELECT w.gigid, w.actid, b.ontime, b.offtime, b.duration,
           coalesce(lag(b.offtime) OVER (PARTITION BY w.gigid, w.actid ORDER BY b.slot), b.gigdate) AS ended
    FROM withdrawal w JOIN bill b ON b.gigid = w.gigid AND b.actid <> w.actid
),
verdict AS (
    SELECT gigid, actid,
           bool_and(ontime BETWEEN ended AND ended + INTERVAL 20 MINUTE
                    AND duration <= 120 AND ontime::DATE = offtime::DATE) AS legal
    FROM remaining GROUP BY ALL
)
SELECT gigid, actid,
       CASE WHEN closes THEN 'CANCEL GIG DUE TO HEADLINE ACT'
            WHEN NOT legal OR sold > capacity THEN 'CANCEL GIG DUE TO INTERVAL / TIME CONFLICT'
            ELSE 'REMOVED' END AS outcome,
       CASE WHEN outcome = 'REMOVED' THEN 0 ELSE sold END AS tickets,
       CASE WHEN outcome = 'REMOVED' THEN 0 ELSE income END AS refund
FROM withdrawal LEFT JOIN verdict USING (gigid, actid) JOIN house USING (gigid)
