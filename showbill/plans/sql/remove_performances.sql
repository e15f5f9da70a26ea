SELECT * FROM act_gig ANTI JOIN cancel_call USING (gigid, actid)
