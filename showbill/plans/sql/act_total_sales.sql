SELECT * FROM seller
