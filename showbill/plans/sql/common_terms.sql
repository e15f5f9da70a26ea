-- Terms that the other files use as if they were tables. `plain_sql` puts them in front of each query.
WITH live_gig AS (
    SELECT * FROM gig WHERE gigstatus <> 'Cancelled'
),
performance AS (
    SELECT *, ontime + to_minutes(duration) AS offtime FROM act_gig
),
bill AS (
    SELECT p.*, g.gigdate, g.gigstatus,
           row_number() OVER stage AS slot,
           count(*) OVER (PARTITION BY gigid) AS slots,
           coalesce(lag(offtime) OVER stage, gigdate) AS previous_end,
           lead(ontime) OVER stage AS next_start
    FROM performance p JOIN gig g USING (gigid)
    WINDOW stage AS (PARTITION BY gigid ORDER BY ontime, duration, actid)
),
breach AS (
    SELECT *, 1 AS test, 'TIME CONFLICT' AS rule FROM bill WHERE ontime < previous_end
    UNION ALL
    SELECT *, 2, 'TIME INTERVAL TOO LARGE' FROM bill WHERE ontime > previous_end + INTERVAL 20 MINUTE
    UNION ALL
    SELECT *, 3, 'ACT OVERTIME' FROM bill WHERE duration > 120
    UNION ALL
    SELECT *, 4, 'DATE CROSSED' FROM bill WHERE ontime::DATE <> offtime::DATE
),
house AS (
    SELECT g.*, v.hirecost, v.capacity,
           (SELECT count(*) FROM ticket t WHERE t.gigid = g.gigid) AS sold,
           (SELECT coalesce(sum(cost), 0)::BIGINT FROM ticket t WHERE t.gigid = g.gigid) AS income,
           (SELECT sum(actfee)::BIGINT FROM act_gig p WHERE p.gigid = g.gigid) AS fees
    FROM gig g LEFT JOIN venue v USING (venueid)
),
first_reason AS (
    SELECT gigid, first(rule ORDER BY slot, test) AS reason
    FROM (SELECT gigid, slot, test, rule FROM breach
          UNION ALL
          SELECT gigid, slot, 5, 'VENUE OVERLOAD' FROM bill JOIN house USING (gigid) WHERE sold > capacity)
    GROUP BY gigid
),
headline AS (
    SELECT DISTINCT gigid, actid, actname, ontime, year(ontime)::INT AS year
    FROM act_gig JOIN act USING (actid)
    QUALIFY rank() OVER (PARTITION BY gigid ORDER BY ontime DESC) = 1
),
live_headline AS (
    SELECT DISTINCT gigid, actname, year FROM headline JOIN live_gig USING (gigid)
),
headline_ticket AS (
    SELECT * FROM live_headline JOIN ticket USING (gigid)
),
regular AS (
    SELECT actname, customername, customeremail, count(*) AS tickets
    FROM headline_ticket t
    GROUP BY actname, customername, customeremail
    HAVING count(DISTINCT year) = (SELECT count(DISTINCT year) FROM live_headline h WHERE h.actname = t.actname)
),
regular_or_none AS (
    SELECT * FROM regular
    UNION ALL
    SELECT DISTINCT actname, '[None]', NULL, 0 FROM live_headline ANTI JOIN regular USING (actname)
),
seller AS (
    SELECT actname, count(*) AS total, row_number() OVER (ORDER BY count(*), actname) AS act_rank
    FROM headline_ticket GROUP BY actname
),
closer AS (
    SELECT gigid, actid, actname FROM bill JOIN act USING (actid) WHERE slot = slots
),
closer_withdraws AS (
    SELECT gigid FROM closer SEMI JOIN cancel_request USING (gigid, actname)
),
feasible AS (
    SELECT *, CASE WHEN total_cost = 0 THEN 0 ELSE (total_cost * tickets + income - 1) // income END::BIGINT
              AS ticket_required
    FROM (SELECT *, hirecost::BIGINT + standardfee AS total_cost FROM venue, act),
         (SELECT sum(cost) AS income, count(*)::HUGEINT AS tickets FROM ticket JOIN live_gig USING (gigid))
    WHERE capacity * income >= total_cost * tickets
),
named_act AS (
    SELECT actname, min(actid) AS actid FROM act GROUP BY actname
),
named_venue AS (
    SELECT * FROM venue QUALIFY venueid = min(venueid) OVER (PARTITION BY venuename)
),
price AS (
    SELECT gigid, pricetype, min(cost) AS list_price FROM gig_ticket GROUP BY ALL
),
screened_booking AS (
    SELECT r.*, list_price, capacity - sold AS seats_left,
           CASE WHEN h.gigid IS NULL THEN 'GIG NOT FOUND'
                WHEN list_price IS NULL THEN 'PRICETYPE NOT FOUND'
                WHEN (length(customername) <= 100 AND length(customeremail) <= 100) IS NOT TRUE
                    THEN 'INVALID REQUEST'
           END AS refusal
    FROM (SELECT DISTINCT * FROM booking_request) r
    LEFT JOIN house h ON h.gigid = r.gigid
    LEFT JOIN price p ON p.gigid = r.gigid AND p.pricetype = r.pricetype
),
booking AS (
    SELECT *,
           CASE WHEN outcome = 'BOOKED' THEN list_price END AS cost,
           CASE WHEN outcome = 'BOOKED' THEN (SELECT coalesce(max(ticketid), 0) FROM ticket)
                                             + row_number() OVER (PARTITION BY outcome ORDER BY seq) END AS ticketid
    FROM (SELECT *, CASE WHEN refusal IS NOT NULL THEN refusal
                         WHEN row_number() OVER (PARTITION BY gigid, refusal ORDER BY seq) > seats_left
                             THEN 'NO AVAILABLE SEAT'
                         ELSE 'BOOKED' END AS outcome
          FROM screened_booking)
),
requested_set AS (
    SELECT seq, entry_no, entry.actid, entry.actfee, entry.ontime, entry.duration, gigdate,
           entry.ontime + to_minutes(entry.duration) AS offtime
    FROM (SELECT seq, unnest(lineup) AS entry, generate_subscripts(lineup, 1) AS entry_no, lineup[1].ontime AS gigdate
          FROM gig_request)
),
requested_bill AS (
    SELECT seq, gigdate,
           bool_and((actid IN (SELECT actid FROM act) AND actfee >= 0 AND duration >= 0 AND ontime IS NOT NULL)
                    IS TRUE) AS sound,
           arg_min(CASE WHEN ontime < previous_end THEN 'TIME CONFLICT'
                        WHEN ontime > previous_end + INTERVAL 20 MINUTE THEN 'TIME INTERVAL TOO LARGE'
                        WHEN duration > 120 THEN 'ACT OVERTIME'
                        WHEN ontime::DATE <> offtime::DATE THEN 'DATE CROSSED' END, slot) AS broken_rule
    FROM (SELECT *, row_number() OVER stage AS slot, coalesce(lag(offtime) OVER stage, gigdate) AS previous_end
          FROM requested_set
          WINDOW stage AS (PARTITION BY seq ORDER BY ontime, duration, actid))
    GROUP BY ALL
),
organising AS (
    SELECT *, CASE WHEN outcome = 'CREATED' THEN (SELECT coalesce(max(gigid), 0) FROM gig)
                                                 + row_number() OVER (PARTITION BY outcome ORDER BY seq) END AS gigid
    FROM (SELECT seq, venueid, gigtitle, gigdate, adult_price,
                 CASE WHEN venueid IS NULL THEN 'VENUE NOT FOUND'
                      WHEN (sound AND length(gigtitle) <= 100 AND adult_price >= 0) IS NOT TRUE THEN 'INVALID REQUEST'
                      ELSE coalesce(broken_rule, 'CREATED') END AS outcome
          FROM gig_request LEFT JOIN named_venue USING (venuename) LEFT JOIN requested_bill USING (seq))
),
cancel_call AS (
    SELECT seq, gigid, actname, actid FROM cancel_request LEFT JOIN named_act USING (actname)
),
-- The bill as each cancel call finds it.
found_bill AS (
    SELECT c.seq, c.actid = b.actid AS leaves, b.*
    FROM cancel_call c JOIN bill b USING (gigid)
    WHERE NOT EXISTS (SELECT 1 FROM cancel_call e WHERE e.gigid = b.gigid AND e.actid = b.actid AND e.seq < c.seq)
),
cancelling AS (
    SELECT c.seq, c.gigid, c.actid, h.sold,
           CASE WHEN c.actid IS NULL THEN 'ACT NOT FOUND'
                WHEN found.seq IS NULL THEN 'GIG NOT FOUND'
                WHEN NOT on_bill THEN 'ACT NOT EXIST IN THIS GIG'
                WHEN last_name = c.actname THEN 'CANCEL GIG DUE TO HEADLINE ACT'
                WHEN NOT legal OR sold > capacity THEN 'CANCEL GIG DUE TO INTERVAL / TIME CONFLICT'
                ELSE 'REMOVED' END AS outcome
    FROM cancel_call c
    LEFT JOIN house h ON h.gigid = c.gigid
    LEFT JOIN (SELECT seq, bool_or(leaves) AS on_bill, arg_max(actname, slot) AS last_name
               FROM found_bill JOIN act USING (actid) GROUP BY seq) found ON found.seq = c.seq
    LEFT JOIN (SELECT seq, bool_and(ontime BETWEEN ended AND ended + INTERVAL 20 MINUTE
                                    AND duration <= 120 AND ontime::DATE = offtime::DATE) AS legal
               FROM (SELECT *, coalesce(lag(offtime) OVER (PARTITION BY seq ORDER BY slot), gigdate) AS ended
                     FROM found_bill WHERE NOT leaves)
               GROUP BY seq) remaining ON remaining.seq = c.seq
),
declared (table_name, field_no, column_name, kind, minimum, max_length) AS (
    VALUES ('venue', 1, 'venueid', 'bigint', NULL, NULL), ('venue', 2, 'venuename', 'text', NULL, 100),
           ('venue', 3, 'hirecost', 'int', 0, NULL), ('venue', 4, 'capacity', 'int', 0, NULL),
           ('act', 1, 'actid', 'bigint', NULL, NULL), ('act', 2, 'actname', 'text', NULL, 100),
           ('act', 3, 'genre', 'text', NULL, 20), ('act', 4, 'members', 'int', 1, NULL),
           ('act', 5, 'standardfee', 'int', 0, NULL),
           ('gig', 1, 'gigid', 'bigint', NULL, NULL), ('gig', 2, 'venueid', 'bigint', NULL, NULL),
           ('gig', 3, 'gigtitle', 'text', NULL, 100), ('gig', 4, 'gigdate', 'time', NULL, NULL),
           ('gig', 5, 'gigstatus', 'text', NULL, 10),
           ('act_gig', 1, 'actid', 'bigint', NULL, NULL), ('act_gig', 2, 'gigid', 'bigint', NULL, NULL),
           ('act_gig', 3, 'actfee', 'int', 0, NULL), ('act_gig', 4, 'ontime', 'time', NULL, NULL),
           ('act_gig', 5, 'duration', 'int', 0, NULL),
           ('gig_ticket', 1, 'gigid', 'bigint', NULL, NULL), ('gig_ticket', 2, 'pricetype', 'text', NULL, 2),
           ('gig_ticket', 3, 'cost', 'int', 0, NULL),
           ('ticket', 1, 'ticketid', 'bigint', NULL, NULL), ('ticket', 2, 'gigid', 'bigint', NULL, NULL),
           ('ticket', 3, 'pricetype', 'text', NULL, 2), ('ticket', 4, 'cost', 'int', 0, NULL),
           ('ticket', 5, 'customername', 'text', NULL, 100), ('ticket', 6, 'customeremail', 'text', NULL, 100)
),
-- One row per field of each line that names a table and has the right number of fields for it.
offered_field AS (
    SELECT *,
           CASE WHEN NOT regexp_full_match(text, '-?[0-9]+') THEN NULL
                WHEN kind = 'int' THEN try_cast(text AS INT)
                WHEN kind = 'bigint' THEN try_cast(text AS BIGINT) END AS number,
           CASE kind WHEN 'text' THEN true
                     WHEN 'time' THEN length(text) = 19 AND (try_cast(text AS TIMESTAMP)::VARCHAR = text) IS TRUE
                     ELSE number IS NOT NULL END AS readable
    FROM (SELECT lineid, d.*, nullif(string_split(payload, chr(9))[field_no], '\N') AS text
          FROM import_line
          JOIN (SELECT *, count(*) OVER (PARTITION BY table_name) AS width FROM declared) d ON tablename = table_name
          WHERE len(string_split(payload, chr(9))) = width)
),
offered_row AS (
    SELECT lineid, table_name, list(text ORDER BY field_no) AS texts, list(number ORDER BY field_no) AS numbers,
           CASE WHEN bool_or(text IS NOT NULL AND NOT readable) THEN 'MALFORMED'
                WHEN bool_or(text IS NULL) THEN 'NULL VALUE'
                WHEN bool_or(number < minimum) THEN 'OUT OF RANGE'
                WHEN bool_or(length(text) > max_length) THEN 'TOO LONG' END AS fault
    FROM offered_field GROUP BY lineid, table_name
),
stored_id AS (
    SELECT 'venue' AS table_name, venueid AS id FROM venue
    UNION ALL SELECT 'act', actid FROM act
    UNION ALL SELECT 'gig', gigid FROM gig
    UNION ALL SELECT 'ticket', ticketid FROM ticket
)
