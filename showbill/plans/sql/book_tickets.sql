SELECT seq, gigid, outcome, ticketid, cost FROM booking
