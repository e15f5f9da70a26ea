WITH known AS (
    SELECT * FROM stored_id UNION SELECT table_name, number FROM offered_field WHERE field_no = 1
)
SELECT k.table_name, k.column_name, 'REFERENCES ' || k.parent AS rule,
       count(number) FILTER (known.id IS NULL) AS bad_rows
FROM (VALUES ('act_gig', 'actid', 'act'), ('act_gig', 'gigid', 'gig'), ('gig_ticket', 'gigid', 'gig'))
    k (table_name, column_name, parent)
LEFT JOIN offered_field f ON f.table_name = k.table_name AND f.column_name = k.column_name
LEFT JOIN known ON known.table_name = k.parent AND known.id = f.number
GROUP BY ALL
