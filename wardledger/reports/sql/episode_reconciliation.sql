SELECT CASE
           WHEN hesid IS NULL OR spell IS NULL THEN 'no_stay'
           WHEN rejected THEN 'rejected'
           WHEN rejected_rows IS NOT NULL THEN 'withheld'
           ELSE coalesce(reason, 'paid')
       END AS outcome,
       count(*) AS episode_rows,
       count(DISTINCT hesid || '/' || spell) AS stays,
       if(outcome = 'paid', (SELECT sum(final_payment) FROM paid_spells), 0) AS total_payment
FROM staged_rows
    LEFT JOIN withheld_stays USING (hesid, spell)
    LEFT JOIN unpaid_spells USING (hesid, spell, hrgcode)
GROUP BY outcome
