SELECT sheet_year, hrg,
       if(regexp_full_match(combined, '- *'), if(sheet_year = 2018, '1', daycase), combined)
           AS daycase,
       if(regexp_full_match(combined, '- *'), elective, combined) AS elective
FROM scan_tariff_sheet
