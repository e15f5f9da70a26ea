SELECT actname, year, count(*) AS year_ticket_sold, act_rank
FROM headline_ticket JOIN seller USING (actname) GROUP BY ALL
