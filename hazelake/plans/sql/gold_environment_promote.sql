SELECT * FROM environment
