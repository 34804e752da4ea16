SELECT * FROM composition
