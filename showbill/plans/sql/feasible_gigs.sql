SELECT venueid, actid, venuename, actname, ticket_required,
       row_number() OVER (PARTITION BY venuename
                          ORDER BY (ticket_required::HUGEINT << 80) // greatest(capacity, 1) DESC,
                                   actname, venueid, actid) AS place
FROM feasible
ORDER BY venuename, place
