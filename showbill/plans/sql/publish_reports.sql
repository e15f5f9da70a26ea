SELECT 'audit_gigs' AS report, count(*) AS row_count FROM live_gig
UNION ALL
SELECT 'lineup', count(*) FROM act_gig
UNION ALL
SELECT 'tickets_to_sell', count(*)
FROM house JOIN gig_ticket USING (gigid) WHERE pricetype = 'A' AND fees + hirecost IS NOT NULL
UNION ALL
SELECT 'headline_sales', count(DISTINCT (actname, year)) + count(DISTINCT actname) FROM headline_ticket
UNION ALL
SELECT 'regular_customers', count(*) FROM regular_or_none
UNION ALL
SELECT 'feasible_gigs', count(*) FROM feasible
