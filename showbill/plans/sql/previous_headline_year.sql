SELECT actname, h.year, max(other.year) FILTER (other.year < h.year) AS previous_year
FROM live_headline h JOIN live_headline other USING (actname)
GROUP BY actname, h.year
