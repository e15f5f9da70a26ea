SELECT gigid, date_trunc('hour', requested_at) AS hour_start, count(*) AS requests, count(list_price) AS priced,
       coalesce(sum(list_price), 0)::BIGINT AS list_value
FROM screened_booking WHERE gigid IS NOT NULL AND requested_at IS NOT NULL
GROUP BY ALL
