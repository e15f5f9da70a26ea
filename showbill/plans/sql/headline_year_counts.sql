SELECT actname, count(DISTINCT year) AS years FROM live_headline GROUP BY ALL
