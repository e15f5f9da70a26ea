WITH purchase AS (
    SELECT [customername, customeremail] AS customer, cost, year(gigdate)::INT AS year,
           min(year(gigdate)::INT) OVER (PARTITION BY customername, customeremail) AS cohort_year
    FROM ticket JOIN live_gig USING (gigid)
)
SELECT cohort_year, year, count(DISTINCT customer) AS customers, sum(cost)::BIGINT AS spend,
       count(DISTINCT customer) / any_value(members) AS retention
FROM purchase
JOIN (SELECT cohort_year, count(DISTINCT customer) AS members FROM purchase GROUP BY ALL) USING (cohort_year)
GROUP BY cohort_year, year
