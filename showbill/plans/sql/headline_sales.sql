SELECT actname, coalesce(year::VARCHAR, 'Total') AS year, count(*) AS year_ticket_sold, act_rank
FROM headline_ticket t JOIN seller USING (actname)
GROUP BY actname, act_rank, ROLLUP (t.year)
ORDER BY act_rank, t.year NULLS LAST
