SELECT seq, gigid, outcome,
       CASE WHEN seq = min(seq) FILTER (outcome LIKE 'CANCEL%') OVER (PARTITION BY gigid) THEN sold ELSE 0 END AS emails
FROM cancelling
