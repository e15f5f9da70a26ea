SELECT seq, outcome, gigid,
       CASE WHEN outcome = 'CREATED' THEN venueid END AS venueid,
       CASE WHEN outcome = 'CREATED' THEN gigdate END AS gigdate
FROM organising
