SELECT DISTINCT seq,
       CASE WHEN gigid IS NULL OR customername IS NULL OR customeremail IS NULL OR pricetype IS NULL
              OR requested_at IS NULL THEN 'NULL VALUE'
            WHEN length(pricetype) > 2 OR length(customername) > 100 OR length(customeremail) > 100 THEN 'TOO LONG'
            ELSE 'CLEAN' END AS verdict,
       requested_at::DATE AS request_date
FROM booking_request
