SELECT 'calculated_tariff' AS table_name, ['rid', 'spell', 'hesid', 'final_payment'] AS column_names,
       count(*) AS table_rows, count(DISTINCT (hesid, spell)) AS stays,
       coalesce(sum(final_payment), 0) AS total_payment
FROM paid_spells
UNION ALL
SELECT name,
       (SELECT list(lower(column_name) ORDER BY ordinal_position)
        FROM information_schema.columns WHERE table_name = name),
       table_rows, stays, NULL
FROM (
    SELECT 'staged_episodes' AS name, count(*) AS table_rows,
           count(DISTINCT (hesid, spell)) FILTER (hesid IS NOT NULL AND spell IS NOT NULL) AS stays
    FROM staged_episodes
    UNION ALL SELECT 'price_sheet_1718', count(*), NULL FROM price_sheet_1718
    UNION ALL SELECT 'price_sheet_1819', count(*), NULL FROM price_sheet_1819
)
