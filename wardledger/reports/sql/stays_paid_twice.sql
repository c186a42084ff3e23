SELECT hesid, spell, count(*) AS paid_rows, list_sort(list(DISTINCT hrgcode)) AS hrgcodes,
       CASE WHEN len(hrgcodes) = paid_rows THEN 'several_codes'
            WHEN len(hrgcodes) = 1 THEN 'repeated_tariff' ELSE 'both' END AS cause,
       sum(final_payment) AS total_payment, max(final_payment) AS highest_payment,
       total_payment - highest_payment AS surplus
FROM paid_spells
GROUP BY hesid, spell
HAVING paid_rows > 1
