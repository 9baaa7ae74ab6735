SELECT * FROM r
