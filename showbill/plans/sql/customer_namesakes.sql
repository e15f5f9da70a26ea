SELECT actname, customername, count(*) AS emails, sum(held)::BIGINT AS tickets, max(held) AS top_tickets
FROM (SELECT actname, customername, count(*) AS held,
             translate(trim(customeremail, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
      FROM headline_ticket GROUP BY ALL)
GROUP BY ALL HAVING emails >= 2
