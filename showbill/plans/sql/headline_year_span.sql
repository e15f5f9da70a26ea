SELECT actname, min(year) AS first_year, max(year) AS last_year FROM live_headline GROUP BY ALL
