WITH latest AS (
    SELECT numbers[1] AS gigid, texts[2] AS pricetype, arg_max(numbers[3], lineid)::INT AS cost
    FROM offered_row WHERE table_name = 'gig_ticket' AND fault IS NULL AND numbers[1] IN (SELECT gigid FROM gig)
    GROUP BY ALL
)
SELECT gigid, pricetype, cost, CASE WHEN list_price IS NULL THEN 'inserted' ELSE 'replaced' END AS effect
FROM latest LEFT JOIN price USING (gigid, pricetype)
UNION ALL
SELECT *, 'kept' FROM gig_ticket ANTI JOIN latest USING (gigid, pricetype)
