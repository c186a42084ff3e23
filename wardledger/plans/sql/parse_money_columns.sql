WITH bare AS (
    SELECT sheet_year, hrg,
           trim(regexp_replace(
               COLUMNS('^(outpatient|combined|daycase|elective|nonelective|per_day|ssem_price)$'),
               '[£,]', '', 'g'), ' ')
    FROM scan_tariff_sheet
)
SELECT sheet_year, hrg,
       try_cast(regexp_extract(
           regexp_replace(COLUMNS(* EXCLUDE (sheet_year, hrg)), '^-?$', '0'),
           '^[+-]?\d+(\.\d+)?$'
       ) AS DECIMAL(19, 4))
FROM bare
