SELECT gigid, fees + hirecost - income AS cost_to_reimburse, cost AS adult_ticket_price,
       cost_to_reimburse // nullif(cost, 0) + (cost_to_reimburse % nullif(cost, 0) > 0)::INT AS adult_ticket_to_sell
FROM house JOIN gig_ticket USING (gigid)
WHERE pricetype = 'A' AND cost_to_reimburse IS NOT NULL
ORDER BY gigid
