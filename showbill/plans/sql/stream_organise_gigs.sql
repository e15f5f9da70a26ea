SELECT gigid, entry_no, seq, venueid, o.gigdate, adult_price, actid, actfee, ontime, duration
FROM organising o JOIN requested_set USING (seq) WHERE outcome = 'CREATED'
