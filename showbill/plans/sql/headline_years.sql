SELECT actname, h.year, max(other.year) FILTER (other.year < h.year) AS previous_year,
       min(other.year) AS first_year, max(other.year) AS last_year, count(DISTINCT other.year) AS years
FROM live_headline h JOIN live_headline other USING (actname)
GROUP BY actname, h.year
