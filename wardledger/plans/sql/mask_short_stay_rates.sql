SELECT sheet_year, hrg, ssem_flag,
       if(regexp_full_match(ssem_flag, '(?i)no *'), NULL, COLUMNS(['ssem_pct', 'ssem_price']))
FROM scan_tariff_sheet
