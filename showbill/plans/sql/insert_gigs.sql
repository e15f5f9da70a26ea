SELECT * FROM gig
UNION ALL
SELECT gigid, venueid, gigtitle, gigdate, 'GoingAhead' FROM organising WHERE outcome = 'CREATED'
