SELECT gigid, income AS total_ticket_income FROM house
