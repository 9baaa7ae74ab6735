SELECT * FROM d
