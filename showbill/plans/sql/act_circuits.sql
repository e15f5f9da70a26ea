WITH RECURSIVE link AS (
    SELECT DISTINCT a.actid AS one, b.actid AS other
    FROM act_gig a JOIN act_gig b USING (gigid) JOIN live_gig USING (gigid)
),
-- Only an act without a lower neighbour can be the lowest of its circuit.
reach (origin, actid) AS (
    SELECT actid, actid FROM act WHERE actid NOT IN (SELECT one FROM link WHERE other < one)
    UNION
    SELECT origin, other FROM reach JOIN link ON one = actid
)
SELECT actid, min(origin) AS circuit, count(*) OVER (PARTITION BY min(origin)) AS circuit_acts FROM reach GROUP BY actid
