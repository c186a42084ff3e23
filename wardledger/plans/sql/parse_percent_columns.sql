SELECT sheet_year, hrg,
       try_cast(regexp_extract(replace(ssem_pct, '%', ''), '^ *([+-]?\d+(\.\d+)?) *$', 1) AS DOUBLE)
           / 100 AS ssem_pct
FROM scan_tariff_sheet
