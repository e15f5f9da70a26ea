SELECT table_name, column_name, 'LENGTH <= ' || d.max_length AS rule,
       count(*) FILTER (length(text) > d.max_length) AS bad_rows
FROM declared d LEFT JOIN offered_field USING (table_name, column_name)
WHERE d.max_length IS NOT NULL
GROUP BY ALL
