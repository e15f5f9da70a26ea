SELECT gigid, max(act_minutes)::BIGINT AS longest_act_minutes, max(act_minutes) > 120 AS act_overtime,
       min(ontime) AS first_on, max(offtime) AS last_off, min(ontime)::DATE <> max(offtime)::DATE AS date_crossed
FROM (SELECT *, sum(duration) OVER (PARTITION BY gigid, actid) AS act_minutes
      FROM (SELECT DISTINCT gigid, actid, ontime, duration, offtime FROM performance JOIN live_gig USING (gigid)))
GROUP BY gigid
