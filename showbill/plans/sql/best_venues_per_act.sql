SELECT actid,
       row_number() OVER (PARTITION BY actid ORDER BY (ticket_required::HUGEINT << 80) // capacity, venueid) AS choice,
       venueid, ticket_required
FROM feasible WHERE capacity > 0
QUALIFY choice <= 3
