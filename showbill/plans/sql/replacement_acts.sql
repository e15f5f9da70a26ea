WITH vacancy AS (
    SELECT DISTINCT gigid, actid, genre, standardfee, gigdate::DATE AS night
    FROM cancel_call JOIN act_gig USING (gigid, actid) JOIN act USING (actid) JOIN gig USING (gigid)
),
candidate AS (
    SELECT v.gigid, v.actid, c.actid AS replacement_actid, c.standardfee AS replacement_fee
    FROM vacancy v
    JOIN act c ON c.genre = v.genre AND c.standardfee <= v.standardfee
    ANTI JOIN act_gig own ON own.gigid = v.gigid AND own.actid = c.actid
    ANTI JOIN (SELECT actid, ontime::DATE AS night FROM act_gig JOIN live_gig USING (gigid)) busy
        ON busy.night = v.night AND busy.actid = c.actid
    QUALIFY row_number() OVER (PARTITION BY v.gigid, v.actid ORDER BY c.standardfee DESC, c.actid) = 1
)
SELECT gigid, actid, replacement_actid, replacement_fee FROM vacancy LEFT JOIN candidate USING (gigid, actid)
