WITH judged AS (
    SELECT ticketid, t.gigid,
           CASE WHEN g.gigid IS NULL THEN 'GIG NOT FOUND'
                WHEN gigstatus = 'Cancelled' THEN CASE WHEN t.cost <> 0 THEN 'NOT REFUNDED' END
                WHEN list_price IS NULL THEN 'PRICETYPE NOT FOUND'
                WHEN NOT EXISTS (SELECT 1 FROM gig_ticket l
                                 WHERE l.gigid = t.gigid AND l.pricetype = t.pricetype AND l.cost = t.cost)
                    THEN 'PRICE DIFFERS' END AS finding,
           t.cost, list_price
    FROM ticket t
    LEFT JOIN gig g ON g.gigid = t.gigid
    LEFT JOIN price p ON p.gigid = t.gigid AND p.pricetype = t.pricetype
)
SELECT * FROM judged WHERE finding IS NOT NULL
