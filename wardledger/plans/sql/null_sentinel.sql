SELECT sheet_year, hrg,
       if(regexp_full_match(outpatient, '- *'), NULL, outpatient) AS outpatient
FROM scan_tariff_sheet
