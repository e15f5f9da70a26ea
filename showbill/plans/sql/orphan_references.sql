SELECT 'gig' AS table_name, venueid AS missing_id, count(*) AS orphan_rows, min(gigid) AS first_id,
       sum(income)::BIGINT AS income
FROM house ANTI JOIN venue USING (venueid) GROUP BY venueid
UNION ALL
SELECT 'ticket', gigid, count(*), min(ticketid), sum(cost)::BIGINT
FROM ticket ANTI JOIN gig USING (gigid) GROUP BY gigid
