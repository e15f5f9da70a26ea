SELECT actname, year, count(*) AS tickets, sum(cost)::BIGINT AS income,
       count(DISTINCT [customername, customeremail]) AS customers
FROM headline_ticket GROUP BY ALL
