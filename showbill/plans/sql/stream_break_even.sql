SELECT gigid, sold, income, greatest(fees + hirecost - income, 0) AS outstanding,
       (outstanding + list_price - 1) // nullif(list_price, 0) AS still_to_sell
FROM house LEFT JOIN (SELECT * FROM price WHERE pricetype = 'A') USING (gigid)
WHERE gigstatus <> 'Cancelled' AND fees + hirecost IS NOT NULL
