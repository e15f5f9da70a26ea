SELECT actname, customername, customeremail,
       count(DISTINCT year) AS years, min(year) AS first_year, max(year) AS last_year
FROM headline_ticket GROUP BY ALL
