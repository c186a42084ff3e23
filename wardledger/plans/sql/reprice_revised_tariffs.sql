SELECT hesid, spell, hrgcode, max(revision_id) AS revision_id,
       count(final_payment) FILTER (price_list = 'written') AS rows_before,
       count(final_payment) FILTER (price_list = 'revised') AS rows_after,
       coalesce(sum(final_payment) FILTER (price_list = 'written'), 0) AS total_before,
       coalesce(sum(final_payment) FILTER (price_list = 'revised'), 0) AS total_after,
       total_after - total_before AS adjustment
FROM priced_variants
WHERE basis = 'staged'
GROUP BY hesid, spell, hrgcode
HAVING rows_before <> rows_after OR adjustment <> 0
