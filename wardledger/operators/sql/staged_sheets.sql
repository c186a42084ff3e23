-- The raw rows of both staged price sheets.
SELECT 2017 AS sheet_year, * EXCLUDE (hrg_name) FROM price_sheet_1718
UNION ALL
SELECT 2018, * EXCLUDE (hrg_name) FROM price_sheet_1819
