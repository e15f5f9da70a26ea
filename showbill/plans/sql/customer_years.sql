SELECT actname, customername, customeremail, year FROM headline_ticket GROUP BY ALL
