WITH keyed AS (
    SELECT r.*, r.table_name IN ('venue', 'act', 'gig', 'ticket')
                AND (s.id IS NOT NULL OR lineid > min(lineid) OVER (PARTITION BY r.table_name, numbers[1])) AS repeats
    FROM offered_row r LEFT JOIN stored_id s ON s.table_name = r.table_name AND s.id = numbers[1]
    WHERE fault IS NULL
),
parent AS (
    SELECT * FROM stored_id UNION ALL SELECT table_name, numbers[1] FROM keyed WHERE NOT repeats
),
verdict AS (
    SELECT lineid, fault AS outcome FROM offered_row WHERE fault IS NOT NULL
    UNION ALL
    SELECT lineid,
           CASE WHEN repeats THEN 'DUPLICATE KEY'
                WHEN table_name = 'act_gig' AND numbers[1] NOT IN (SELECT id FROM parent WHERE table_name = 'act')
                  OR table_name = 'act_gig' AND numbers[2] NOT IN (SELECT id FROM parent WHERE table_name = 'gig')
                  OR table_name = 'gig_ticket' AND numbers[1] NOT IN (SELECT id FROM parent WHERE table_name = 'gig')
                    THEN 'MISSING PARENT'
                ELSE 'LOADED' END
    FROM keyed
)
SELECT lineid, tablename, coalesce(outcome, 'MALFORMED') AS outcome FROM import_line LEFT JOIN verdict USING (lineid)
