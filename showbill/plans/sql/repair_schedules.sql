WITH RECURSIVE repaired (gigid, slot, actid, ontime, new_ontime, duration) AS (
    SELECT gigid, 0::BIGINT, NULL::BIGINT, gigdate, gigdate, 0 FROM live_gig
    UNION ALL
    SELECT b.gigid, b.slot, b.actid, b.ontime,
           least(greatest(b.ontime, r.new_ontime + to_minutes(r.duration)),
                 r.new_ontime + to_minutes(r.duration) + INTERVAL 20 MINUTE),
           b.duration
    FROM repaired r JOIN bill b ON b.gigid = r.gigid AND b.slot = r.slot + 1
)
SELECT gigid, slot, actid, ontime, new_ontime,
       new_ontime::DATE <> (new_ontime + to_minutes(duration))::DATE AS date_crossed
FROM repaired WHERE new_ontime <> ontime
