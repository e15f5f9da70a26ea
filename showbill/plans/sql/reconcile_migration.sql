WITH sides AS (
    SELECT 'venue' AS table_name, venueid AS id, to_json(t) AS fields, false AS migrated FROM venue t
    UNION ALL SELECT 'act', actid, to_json(t), false FROM act t
    UNION ALL SELECT 'gig', gigid, to_json(t), false FROM gig t
    UNION ALL SELECT 'act_gig', gigid, to_json(t), false FROM act_gig t
    UNION ALL SELECT 'gig_ticket', gigid, to_json(t), false FROM gig_ticket t
    UNION ALL SELECT 'ticket', ticketid, to_json(t), false FROM ticket t
    UNION ALL SELECT 'venue', venueid, to_json(t), true FROM (SELECT * EXCLUDE rowno FROM migrated_venue) t
    UNION ALL SELECT 'act', actid, to_json(t), true FROM (SELECT * EXCLUDE rowno FROM migrated_act) t
    UNION ALL SELECT 'gig', gigid, to_json(t), true FROM (SELECT * EXCLUDE rowno FROM migrated_gig) t
    UNION ALL SELECT 'act_gig', gigid, to_json(t), true FROM (SELECT * EXCLUDE rowno FROM migrated_act_gig) t
    UNION ALL SELECT 'gig_ticket', gigid, to_json(t), true FROM (SELECT * EXCLUDE rowno FROM migrated_gig_ticket) t
    UNION ALL SELECT 'ticket', ticketid, to_json(t), true FROM (SELECT * EXCLUDE rowno FROM migrated_ticket) t
), equal_rows AS (
    SELECT table_name, id, fields, count(*) FILTER (NOT migrated) AS stored, count(*) FILTER (migrated) AS copied
    FROM sides GROUP BY ALL
), by_id AS (
    SELECT table_name, id, sum(stored)::BIGINT AS stored_rows, sum(copied)::BIGINT AS migrated_rows,
        sum(greatest(stored - copied, 0))::BIGINT AS missing, sum(greatest(copied - stored, 0))::BIGINT AS surplus,
        any_value(fields) FILTER (stored > copied) AS was, any_value(fields) FILTER (copied > stored) AS became
    FROM equal_rows GROUP BY ALL
)
SELECT * EXCLUDE (was, became), CASE WHEN missing = 1 AND surplus = 1 THEN
    array_to_string([name FOR name IN json_keys(was) IF (was ->> name) IS DISTINCT FROM (became ->> name)], ',')
END AS changed_columns
FROM by_id WHERE missing + surplus > 0
