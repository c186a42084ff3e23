SELECT tariff_year, hrgcode, count(final_payment) AS paid_rows,
       sum(if(category = 'ssem', final_payment, 0)) AS ssem_total,
       sum(if(category = 'non-elective', final_payment, 0)) AS nonelective_total,
       sum(if(category = 'daycase', final_payment, 0)) AS daycase_total,
       sum(if(category = 'outpatient', final_payment, 0)) AS outpatient_total,
       sum(if(category = 'ord-elective', final_payment, 0)) AS elective_total,
       sum(if(category = 'other', final_payment, 0)) AS other_total,
       coalesce(sum(final_payment), 0) AS total_payment,
       (rank() OVER (PARTITION BY tariff_year ORDER BY total_payment DESC))::INTEGER AS year_rank,
       total_payment::DOUBLE / nullif(sum(total_payment) OVER (PARTITION BY tariff_year), 0)
           AS year_share
FROM (SELECT DISTINCT year(dt_effect)::INTEGER AS tariff_year, hrgcode FROM load_tariff_history)
    LEFT JOIN paid_spells USING (tariff_year, hrgcode)
GROUP BY tariff_year, hrgcode
