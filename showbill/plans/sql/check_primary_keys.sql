SELECT table_name, column_name, 'PRIMARY KEY' AS rule, count(id) - count(DISTINCT id) AS bad_rows
FROM declared
LEFT JOIN (SELECT * FROM stored_id
           UNION ALL SELECT table_name, number FROM offered_field WHERE field_no = 1) USING (table_name)
WHERE column_name = table_name || 'id'
GROUP BY ALL
