SELECT actname, customername, customeremail, career[-1] AS missed_year, tickets, spend
FROM (SELECT actname, customername, customeremail, list_sort(list(DISTINCT year)) AS attended,
             count(*) AS tickets, sum(cost)::BIGINT AS spend
      FROM headline_ticket GROUP BY ALL)
JOIN (SELECT actname, list_sort(list(DISTINCT year)) AS career FROM live_headline GROUP BY ALL) USING (actname)
WHERE len(career) >= 3 AND attended = array_pop_back(career)
