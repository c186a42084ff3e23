WITH sides AS (
    SELECT hesid, spell,
           count(*) FILTER (basis = 'staged') AS rows_before,
           count(*) FILTER (basis = 'merged') AS rows_after,
           sum(if(basis = 'staged', final_payment, 0)) AS total_before,
           sum(if(basis = 'merged', final_payment, 0)) AS total_after
    FROM priced_variants
    WHERE price_list = 'written' AND final_payment IS NOT NULL
    GROUP BY ALL
)
SELECT hesid, spell,
       CASE 0 WHEN rows_before THEN 'added' WHEN rows_after THEN 'removed' ELSE 'changed' END
           AS change_kind,
       rows_before, rows_after, total_before, total_after, total_after - total_before AS adjustment
FROM sides
WHERE rows_before <> rows_after OR total_before <> total_after
