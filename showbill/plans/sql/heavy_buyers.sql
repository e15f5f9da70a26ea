SELECT translate(trim(customeremail, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
       count(*) AS tickets
FROM ticket
GROUP BY email HAVING 1000 * tickets >= (SELECT count(*) FROM ticket)
