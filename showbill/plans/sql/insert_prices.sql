SELECT * FROM gig_ticket
UNION ALL
SELECT gigid, 'A', adult_price FROM organising WHERE outcome = 'CREATED'
