SELECT ticketid, seq, gigid, pricetype, cost, customername, customeremail FROM booking WHERE outcome = 'BOOKED'
