SELECT * FROM staged_sheets
