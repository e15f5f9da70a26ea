SELECT * FROM act_gig
UNION ALL
SELECT actid, gigid, actfee, ontime, duration FROM organising JOIN requested_set USING (seq) WHERE outcome = 'CREATED'
