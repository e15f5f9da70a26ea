WITH RECURSIVE person AS (
    SELECT customername, customeremail, min(ticketid) AS id, count(*) AS tickets,
           translate(trim(customername, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
           translate(trim(customeremail, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
           CASE WHEN contains(email, '@') THEN nullif(split_part(email, '@', 1), '') END AS mailbox
    FROM ticket GROUP BY customername, customeremail
),
link AS (
    SELECT a.id AS one, b.id AS other
    FROM person a JOIN person b USING (mailbox) WHERE a.email = b.email OR a.name = b.name
),
reach (id, other) AS (
    SELECT id, id FROM person
    UNION
    SELECT reach.id, link.other FROM reach JOIN link ON link.one = reach.other
)
SELECT p.customername, p.customeremail, min(q.id) AS account, sum(q.tickets)::BIGINT AS account_tickets
FROM person p JOIN reach ON reach.id = p.id JOIN person q ON q.id = reach.other
GROUP BY ALL
