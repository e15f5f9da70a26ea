SELECT seq, venueid, fees + hirecost AS total_cost,
       CASE WHEN adult_price > 0 THEN (total_cost + adult_price - 1) // adult_price END AS tickets_required,
       tickets_required <= capacity AS fits
FROM gig_request
JOIN named_venue USING (venuename)
JOIN (SELECT seq, sum(actfee)::BIGINT AS fees FROM requested_set
      GROUP BY seq HAVING bool_and((actfee >= 0) IS TRUE)) USING (seq)
