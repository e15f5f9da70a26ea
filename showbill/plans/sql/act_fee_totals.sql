SELECT gigid, fees AS total_act_fee FROM house WHERE fees IS NOT NULL
