WITH engagement AS (
    SELECT actid, gigid, sum(actfee)::BIGINT AS pay, bool_or(h.year IS NOT NULL) AS headlines
    FROM act_gig JOIN live_gig USING (gigid) LEFT JOIN headline h USING (gigid, actid)
    GROUP BY ALL
)
SELECT actid, count(gigid) AS gigs, count(*) FILTER (headlines) AS headline_gigs, coalesce(sum(pay), 0)::BIGINT AS fees,
       count(*) FILTER (pay < standardfee) AS below_standard, median(pay)::DOUBLE AS median_pay
FROM act LEFT JOIN engagement USING (actid)
GROUP BY actid
