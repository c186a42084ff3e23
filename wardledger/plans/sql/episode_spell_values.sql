SELECT * EXCLUDE (basis) FROM stay_values WHERE basis = 'staged'
