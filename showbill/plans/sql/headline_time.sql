SELECT DISTINCT gigid, ontime, year FROM headline
