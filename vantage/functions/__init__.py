"""Column expressions: NULL-strict extremes, month arithmetic, strict date parsing,
key normalisation, birth-number ages and reversible key protection."""
