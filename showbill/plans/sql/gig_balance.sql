SELECT gigid, fees AS total_act_fee, hirecost, fees + hirecost AS total_cost,
       income AS total_ticket_income, total_cost - income AS cost_to_reimburse
FROM house WHERE total_cost IS NOT NULL
