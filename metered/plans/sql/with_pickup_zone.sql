SELECT * FROM cz
