-- The spell rows on each basis, classified and priced by each price list.
WITH price_lists AS (
    SELECT 'written' AS price_list, * FROM load_tariff_history
    UNION ALL BY NAME
    SELECT 'corrected' AS price_list, * FROM typed_tariffs WHERE origin = 'corrected'
    UNION ALL BY NAME
    SELECT 'revised' AS price_list, * FROM merge_price_revisions
    UNION ALL BY NAME
    SELECT 'extended' AS price_list, * FROM import_price_sheets
    UNION ALL BY NAME
    SELECT 'extended' AS price_list, * FROM load_tariff_history
    WHERE year(dt_effect) NOT IN (SELECT sheet_year FROM import_price_sheets)
    UNION ALL BY NAME
    SELECT 'carried' AS price_list,
           * REPLACE (TIMESTAMP '2018-04-01' AS dt_effect, TIMESTAMP '2019-04-01' AS dt_expire)
    FROM load_tariff_history AS old
    WHERE year(old.dt_effect) = 2017
), classified AS (
    SELECT *, year(dt_effect)::INTEGER AS tariff_year,
           admimeth IN ('21', '22', '23', '24', '25', '28', '2A', '2B', '2C', '2D') AS is_emergency,
           admimeth IN ('11', '12', '13') AS is_planned,
           admiage < 19 AS is_under_19,
           ssem_valid IS NOT DISTINCT FROM 'YES' AS is_ssem_code,
           speldur < 2 AS is_under_2_days,
           speldur = 0 AS is_same_day,
           classpat IS NOT DISTINCT FROM 2 AS is_day_class,
           CASE
               WHEN is_emergency
                   THEN if(is_under_19 AND is_under_2_days AND is_ssem_code, 'ssem', 'non-elective')
               WHEN NOT is_planned THEN 'other'
               WHEN NOT is_same_day THEN 'ord-elective'
               ELSE if(is_day_class, 'daycase', 'outpatient')
           END AS category
    FROM spell_variants JOIN price_lists USING (hrgcode)
    WHERE dt_effect <= spelend AND spelend < dt_expire
        AND (basis = 'staged' OR price_list = 'written')
)
SELECT *,
       category = 'ssem' AND price_list = 'corrected' AS is_reduced,
       is_reduced OR category IN ('daycase', 'outpatient') AS is_flat,
       CASE
           WHEN is_reduced THEN trf_ssem
           WHEN is_flat THEN if(category = 'daycase', trf_dayc, trf_outp)
           ELSE if(category = 'non-elective', trf_nelec, trf_oelec)
       END AS base_price,
       if(is_flat, NULL, if(category = 'non-elective', trim_nelec, trim_oelec)) AS trim_point,
       if(is_flat OR speldur < trim_point, 0, speldur - trim_point) AS excess_days,
       try_cast(if(is_flat, 0, excess_days * trim_pay) AS DECIMAL(19, 4)) AS long_stay_payment,
       try_cast(base_price + long_stay_payment AS DECIMAL(19, 4)) AS final_payment
FROM classified
