SELECT seq, gigid, outcome, cost FROM booking
