SELECT genre, year, row_number() OVER (PARTITION BY genre, year ORDER BY income DESC, tickets DESC, actid) AS place,
       actid, income, tickets
FROM (SELECT translate(trim(genre, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS genre,
             year, actid, sum(cost)::BIGINT AS income, count(*) AS tickets
      FROM headline JOIN live_gig USING (gigid) JOIN ticket USING (gigid) JOIN act USING (actid)
      GROUP BY ALL)
QUALIFY place <= 5
