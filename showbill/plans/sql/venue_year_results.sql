WITH result AS (
    SELECT venueid, year, count(*) FILTER (live) AS gigs, count(*) FILTER (NOT live) AS cancelled,
           sum(sold * live::INT)::BIGINT AS tickets, sum(income * live::INT)::BIGINT AS income,
           sum((hirecost + coalesce(fees, 0)) * live::INT)::BIGINT AS total_cost
    FROM (SELECT *, year(gigdate) AS year, gigstatus <> 'Cancelled' AS live FROM house WHERE hirecost IS NOT NULL)
    GROUP BY venueid, ROLLUP (year)
)
SELECT r.* REPLACE (coalesce(r.year::VARCHAR, 'Total') AS year), r.income - r.total_cost AS profit,
       r.income - r.total_cost - (b.income - b.total_cost) AS profit_change
FROM result r LEFT JOIN result b ON b.venueid = r.venueid AND b.year = r.year - 1
