SELECT * EXCLUDE (is_emergency, is_planned, category) FROM classify_spells
