SELECT gigid, slot, actname FROM breach JOIN act USING (actid) WHERE rule = 'DATE CROSSED'
