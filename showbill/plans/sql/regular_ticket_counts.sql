SELECT * FROM regular_or_none
