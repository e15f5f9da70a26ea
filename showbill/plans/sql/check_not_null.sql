SELECT table_name, column_name, 'NOT NULL' AS rule, count(lineid) FILTER (text IS NULL) AS bad_rows
FROM declared LEFT JOIN offered_field USING (table_name, column_name)
GROUP BY ALL
