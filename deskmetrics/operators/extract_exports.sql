SELECT * FROM extract
