WITH {staged} SELECT * FROM canc
