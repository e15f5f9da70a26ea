SELECT * REPLACE (cost - refund AS cost)
FROM (SELECT *, CASE WHEN gigid IN (SELECT gigid FROM closer_withdraws
                                    UNION SELECT gigid FROM gig WHERE gigstatus = 'Cancelled')
                     THEN cost ELSE 0 END AS refund
      FROM ticket)
