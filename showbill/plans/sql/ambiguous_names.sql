WITH named AS (
    SELECT 'act' AS table_name, actid AS id, actname AS name,
           (SELECT count(*) FROM cancel_request r WHERE r.actname = act.actname) AS calls
    FROM act
    UNION ALL
    SELECT 'venue', venueid, venuename, (SELECT count(*) FROM gig_request r WHERE r.venuename = venue.venuename)
    FROM venue
)
SELECT table_name, id, name, count(*) OVER (PARTITION BY table_name, folded) AS lookalikes,
       min(id) OVER (PARTITION BY table_name, name) AS resolves_to, calls
FROM (SELECT *, translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM named)
QUALIFY lookalikes > 1
