-- All but the surrogate key.
SELECT * FROM distinct_spells
