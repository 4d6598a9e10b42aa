SELECT * FROM training
