SELECT * FROM live_gig
