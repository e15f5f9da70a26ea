SELECT gigid, customeremail FROM ticket SEMI JOIN closer_withdraws USING (gigid)
