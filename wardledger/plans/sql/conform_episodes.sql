SELECT * EXCLUDE (rejected) FROM staged_rows WHERE NOT rejected
