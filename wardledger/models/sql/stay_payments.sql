-- Each clean stay with its year of discharge and its total payment, which is null if it has none.
SELECT *, year(discharge_date - INTERVAL 3 MONTH) AS discharge_year
FROM stay_list
    LEFT JOIN (SELECT hesid, spell, sum(final_payment) AS paid FROM paid_spells GROUP BY ALL)
        USING (hesid, spell)
