SELECT DISTINCT actname, dense_rank() OVER (ORDER BY actname) AS act_rank FROM headline
