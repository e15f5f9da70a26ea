SELECT gigid, sold AS ticket_sold FROM house SEMI JOIN live_gig USING (gigid) WHERE sold > 0
