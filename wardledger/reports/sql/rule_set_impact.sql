WITH sides AS (
    SELECT tariff_year, category,
           count(*) FILTER (price_list = 'written') AS written_rows,
           count(*) FILTER (price_list = 'corrected') AS corrected_rows,
           sum(if(price_list = 'written', final_payment, 0)) AS written,
           sum(if(price_list = 'corrected', final_payment, 0)) AS corrected
    FROM priced_variants
    WHERE basis = 'staged' AND price_list IN ('written', 'corrected') AND final_payment IS NOT NULL
    GROUP BY tariff_year, category, hesid, spell, hrgcode
)
SELECT tariff_year, category,
       sum(written_rows)::BIGINT AS rows_written, sum(corrected_rows)::BIGINT AS rows_corrected,
       sum(written) AS total_written, sum(corrected) AS total_corrected,
       total_corrected - total_written AS difference,
       count(*) FILTER (written_rows <> corrected_rows OR written <> corrected) AS spells_changed
FROM sides
GROUP BY tariff_year, category
