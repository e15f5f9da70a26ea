SELECT row_number() OVER (ORDER BY gigid, ontime, duration, actid, actfee) AS performanceid, *
FROM (SELECT actid, gigid, actfee, ontime, duration, offtime, count(*) AS copies FROM performance GROUP BY ALL)
