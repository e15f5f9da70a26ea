SELECT gigid, sold, capacity, capacity - sold AS seats_left,
       (sold > capacity AND gigid IN (SELECT gigid FROM act_gig)) IS TRUE AS overloaded
FROM house
