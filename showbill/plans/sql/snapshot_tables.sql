WITH number_cell AS (
    SELECT 'venue' AS table_name, * FROM (UNPIVOT (SELECT venueid, hirecost, capacity FROM venue) ON COLUMNS(*))
    UNION ALL SELECT 'act', * FROM (UNPIVOT (SELECT actid, members, standardfee FROM act) ON COLUMNS(*))
    UNION ALL SELECT 'gig', * FROM (UNPIVOT (SELECT gigid, venueid FROM gig) ON COLUMNS(*))
    UNION ALL SELECT 'act_gig', * FROM (UNPIVOT (SELECT actid, gigid, actfee, duration FROM act_gig) ON COLUMNS(*))
    UNION ALL SELECT 'gig_ticket', * FROM (UNPIVOT (SELECT gigid, cost FROM gig_ticket) ON COLUMNS(*))
    UNION ALL SELECT 'ticket', * FROM (UNPIVOT (SELECT ticketid, gigid, cost FROM ticket) ON COLUMNS(*))
),
time_cell AS (
    SELECT 'gig' AS table_name, 'gigdate' AS name, gigdate AS value FROM gig
    UNION ALL SELECT 'act_gig', 'ontime', ontime FROM act_gig
),
text_cell AS (
    SELECT 'venue' AS table_name, 'venuename' AS name, venuename AS value FROM venue
    UNION ALL SELECT 'act', * FROM (UNPIVOT (SELECT actname, genre FROM act) ON COLUMNS(*))
    UNION ALL SELECT 'gig', * FROM (UNPIVOT (SELECT gigtitle, gigstatus FROM gig) ON COLUMNS(*))
    UNION ALL SELECT 'gig_ticket', 'pricetype', pricetype FROM gig_ticket
    UNION ALL SELECT 'ticket', * FROM (UNPIVOT (SELECT pricetype, customername, customeremail FROM ticket)
                                       ON COLUMNS(*))
),
described (table_name, column_name, row_count, distinct_values, low, high) AS (
    SELECT table_name, name, count(*), count(DISTINCT value), min(value)::VARCHAR, max(value)::VARCHAR
    FROM number_cell GROUP BY ALL
    UNION ALL
    SELECT table_name, name, count(*), count(DISTINCT value),
           strftime(min(value), '%Y-%m-%d %H:%M:%S'), strftime(max(value), '%Y-%m-%d %H:%M:%S')
    FROM time_cell GROUP BY ALL
    UNION ALL
    SELECT table_name, name, count(*), count(DISTINCT value), min(value), max(value) FROM text_cell GROUP BY ALL
)
SELECT table_name, column_name, coalesce(row_count, 0) AS row_count, coalesce(distinct_values, 0) AS distinct_values,
       low, high
FROM declared LEFT JOIN described USING (table_name, column_name)
