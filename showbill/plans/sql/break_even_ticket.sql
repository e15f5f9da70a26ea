WITH goal AS (
    SELECT gigid, fees + hirecost AS total_cost FROM house SEMI JOIN live_gig USING (gigid) WHERE total_cost IS NOT NULL
),
sale AS (
    SELECT gigid, ticketid, sum(cost) OVER so_far AS takings, count(*) OVER so_far AS turn
    FROM ticket WINDOW so_far AS (PARTITION BY gigid ORDER BY ticketid)
)
SELECT goal.gigid, total_cost, min(ticketid) AS ticketid, arg_min(turn, ticketid) AS tickets_needed
FROM goal LEFT JOIN sale ON sale.gigid = goal.gigid AND takings >= total_cost
GROUP BY ALL
