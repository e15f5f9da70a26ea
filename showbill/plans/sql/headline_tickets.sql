SELECT h.*, t.ticketid, t.customername, t.customeremail FROM live_headline h LEFT JOIN ticket t ON t.gigid = h.gigid
