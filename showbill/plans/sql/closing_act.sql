SELECT * FROM closer
