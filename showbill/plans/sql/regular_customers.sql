SELECT actname, row_number() OVER (PARTITION BY actname ORDER BY tickets DESC, customername, customeremail) AS place,
       customername, customeremail, tickets
FROM regular_or_none
ORDER BY actname, place
