SELECT DISTINCT gigid, h.actname, ontime, year, h.actname = closer.actname AS closing
FROM headline h JOIN closer USING (gigid)
