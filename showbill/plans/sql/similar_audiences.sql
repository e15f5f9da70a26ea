WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY actname) AS size
    FROM (SELECT DISTINCT actname, customername, customeremail FROM headline_ticket)
)
SELECT a.actname AS actname_a, b.actname AS actname_b,
       count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audience a JOIN audience b USING (customername, customeremail)
WHERE a.actname < b.actname
GROUP BY a.actname, b.actname, a.size, b.size
HAVING shared >= 10 AND 5 * shared >= a.size + b.size - shared
