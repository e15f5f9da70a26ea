SELECT gigid, slot, actid, actname, ontime, offtime, duration, previous_end, next_start
FROM bill JOIN act USING (actid)
