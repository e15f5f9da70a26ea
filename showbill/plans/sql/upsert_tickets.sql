WITH latest AS (
    SELECT numbers[1] AS ticketid, numbers[2] AS gigid, texts[3] AS pricetype, numbers[4]::INT AS cost,
           texts[5] AS customername, texts[6] AS customeremail
    FROM offered_row WHERE table_name = 'ticket' AND fault IS NULL
    QUALIFY lineid = max(lineid) OVER (PARTITION BY numbers[1])
),
differing AS (
    SELECT * FROM latest EXCEPT SELECT * FROM ticket
)
SELECT *, CASE WHEN ticketid IN (SELECT ticketid FROM ticket) THEN 'updated' ELSE 'inserted' END AS effect
FROM differing
UNION ALL
SELECT *, 'unchanged' FROM ticket ANTI JOIN differing USING (ticketid)
