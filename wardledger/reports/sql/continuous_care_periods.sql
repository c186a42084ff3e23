WITH marked AS (
    SELECT *,
           if(admission_date <= 1 + max(discharge_date) OVER (
               PARTITION BY hesid ORDER BY admission_date, discharge_date, spell
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), NULL, admission_date) AS opens
    FROM stay_list
        LEFT JOIN (SELECT hesid, spell, sum(final_payment) AS paid FROM paid_spells GROUP BY ALL)
            USING (hesid, spell)
    WHERE speldur >= 0
)
SELECT hesid, period_start, max(discharge_date) AS period_end, count(*) AS stays,
       coalesce(sum(paid), 0) AS total_payment
FROM (
    SELECT *, max(opens) OVER (PARTITION BY hesid ORDER BY admission_date) AS period_start
    FROM marked
)
GROUP BY ALL
