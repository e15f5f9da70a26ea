SELECT gigid, hirecost FROM house WHERE hirecost IS NOT NULL
