WITH served AS (
    SELECT gigid, customeremail, true AS has_seat FROM ticket
    UNION
    SELECT gigid, customeremail, true FROM booking WHERE outcome = 'BOOKED'
)
SELECT gigid, greatest(seats_left, 0) AS free_seats, max(seq) FILTER (outcome = 'BOOKED') AS last_seat_seq,
       count(*) FILTER (outcome <> 'BOOKED') AS refused,
       (sum(list_price) FILTER (outcome <> 'BOOKED'))::BIGINT AS lost_income,
       count(DISTINCT customeremail) FILTER (has_seat IS NULL) AS shut_out
FROM booking LEFT JOIN served USING (gigid, customeremail)
WHERE refusal IS NULL
GROUP BY ALL HAVING refused > 0
