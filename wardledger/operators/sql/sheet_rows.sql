-- The raw price rows of all inputs: staged sheets, usable uploads and revisions.
WITH wanted AS (
    SELECT [
        'hrg code',
        'outpatient procedure tariff (£)',
        'combined day case ordinary elective spell tariff (£)',
        'day case spell tariff (£)',
        'ordinary elective spell tariff (£)',
        'non-elective spell tariff (£)',
        'ordinary elective long stay trim point (days)',
        'non-elective long stay trim point (days)',
        'per day long stay payment (for days exceeding trim point) (£)',
        'reduced short stay emergency tariff applicable?',
        '% applied in calculation of reduced short stay emergency tariff',
        'reduced short stay emergency tariff (£)'
    ] AS headers,
    sheet_year,
    [lower(trim(regexp_replace(h, '[ \t\r\n]+', ' ', 'g'), ' ')) FOR h IN cells] AS found
    FROM sheet_uploads
    WHERE row_no = 1 AND sheet_year BETWEEN 1753 AND 9998
), uploaded AS (
    SELECT sheet_year, row_no, [cells[list_position(found, h)] FOR h IN headers] AS c
    FROM sheet_uploads JOIN wanted USING (sheet_year)
    WHERE row_no <> 1 AND list_has_all(found, headers)
)
SELECT unnest(['written', 'corrected']) AS origin, * FROM staged_sheets
UNION ALL BY NAME
SELECT 'revision' AS origin, * FROM price_revisions
UNION ALL BY NAME
SELECT 'upload' AS origin, sheet_year, row_no,
       c[1] AS hrg, c[2] AS outpatient, c[3] AS combined, c[4] AS daycase, c[5] AS elective,
       c[6] AS nonelective, c[7] AS elective_trim, c[8] AS nonelective_trim, c[9] AS per_day,
       c[10] AS ssem_flag, c[11] AS ssem_pct, c[12] AS ssem_price
FROM uploaded
