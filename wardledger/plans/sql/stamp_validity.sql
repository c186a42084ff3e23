SELECT * EXCLUDE (sheet_year),
       make_date(sheet_year, 4, 1)::TIMESTAMP AS dt_effect,
       make_date(sheet_year + 1, 4, 1)::TIMESTAMP AS dt_expire
FROM scan_tariff_sheet
