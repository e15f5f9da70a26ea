SELECT gigid, actid, actname, ontime, offtime, duration FROM performance JOIN act USING (actid)
