SELECT * FROM c
