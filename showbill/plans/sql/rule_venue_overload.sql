SELECT gigid, sold, capacity FROM house WHERE sold > capacity AND gigid IN (SELECT gigid FROM act_gig)
