SELECT * FROM preprocess
