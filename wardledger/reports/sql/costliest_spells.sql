SELECT tariff_year, left(hrgcode, 1) AS chapter,
       (row_number() OVER (
           PARTITION BY tariff_year, chapter ORDER BY sum(final_payment) DESC, hesid, spell, hrgcode
       ))::INTEGER AS place,
       hesid, spell, hrgcode, speldur,
       sum(long_stay_payment) AS long_stay_total, sum(final_payment) AS total_payment
FROM paid_spells
GROUP BY tariff_year, hesid, spell, hrgcode, speldur
QUALIFY place <= 10
