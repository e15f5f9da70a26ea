SELECT table_name, column_name, CASE column_name WHEN 'members' THEN '> 0' ELSE '>= 0' END AS rule,
       count(*) FILTER (number < d.minimum) AS bad_rows
FROM declared d LEFT JOIN offered_field USING (table_name, column_name)
WHERE d.minimum IS NOT NULL
GROUP BY ALL
