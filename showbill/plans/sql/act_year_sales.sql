SELECT actname, year, count(*) AS year_ticket_sold FROM headline_ticket GROUP BY ALL
