SELECT * EXCLUDE (basis) FROM spell_variants WHERE basis = 'staged'
