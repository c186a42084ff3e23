WITH expectations AS (
    SELECT CASE WHEN admiage >= 85 THEN '85-120' WHEN admiage >= 65 THEN '65-84'
                WHEN admiage >= 19 THEN '19-64' ELSE '0-18' END AS band,
           isodow(spelstart)::INTEGER AS day_no, speldur,
           avg(speldur) OVER (PARTITION BY hrgcode, admission_group) AS expected
    FROM build_spells NATURAL JOIN stay_list
    WHERE speldur >= 0 AND admiage BETWEEN 0 AND 120
)
SELECT coalesce(band, 'all') AS age_band, coalesce(day_no, 0) AS admission_weekday,
       count(*) AS spell_rows, sum(speldur)::BIGINT AS observed_days,
       sum(expected) AS expected_days,
       observed_days / nullif(expected_days, 0) AS stay_ratio
FROM expectations
GROUP BY CUBE (band, day_no)
HAVING spell_rows > 0
