SELECT gigid, slot, rule, actname FROM breach JOIN act USING (actid)
