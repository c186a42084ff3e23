SELECT hesid, spell, hrgcode, tariff_year, category, speldur, long_stay_payment, final_payment,
       len(amounts) AS peer_rows, amounts[(len(amounts) + 1) // 2] AS peer_median,
       (list_position(amounts, final_payment) - 1) / peer_rows AS share_below
FROM paid_spells JOIN (
    SELECT tariff_year, hrgcode, category, list_sort(list(final_payment)) AS amounts
    FROM paid_spells
    GROUP BY ALL
) USING (tariff_year, hrgcode, category)
WHERE peer_median > 0 AND final_payment > 2 * peer_median
