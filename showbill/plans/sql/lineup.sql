SELECT gigid, row_number() OVER (PARTITION BY gigid ORDER BY ontime, offtime, actname) AS slot, actname, ontime, offtime
FROM (SELECT gigid, actname, strftime(ontime, '%H:%M:%S') AS ontime, strftime(offtime, '%H:%M:%S') AS offtime
      FROM performance JOIN act USING (actid))
ORDER BY gigid, slot
