SELECT *, rows_read - rows_stored AS rows_rejected
FROM (
    VALUES
        ('staged_episodes', (SELECT count(*) FROM staged_episodes),
         (SELECT count(*) FROM conform_episodes)),
        ('price_sheet_1718', (SELECT count(*) FROM price_sheet_1718),
         (SELECT count(*) FROM load_tariff_history WHERE year(dt_effect) = 2017)),
        ('price_sheet_1819', (SELECT count(*) FROM price_sheet_1819),
         (SELECT count(*) FROM load_tariff_history WHERE year(dt_effect) = 2018))
) AS t (source_table, rows_read, rows_stored)
