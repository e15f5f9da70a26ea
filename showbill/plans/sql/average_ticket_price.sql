SELECT coalesce(sum(cost), 0)::BIGINT AS income, count(*) AS tickets, sum(cost)::DOUBLE / count(*) AS average_price
FROM ticket SEMI JOIN live_gig USING (gigid)
