-- Each clean staged stay once, with its dates, its admission group and its smallest code.
SELECT hesid, spell, admiage, speldur, min(hrgcode) AS code,
       spelstart::DATE AS admission_date, spelend::DATE AS discharge_date,
       CASE
           WHEN admimeth IN ('21', '22', '23', '24', '25', '28', '2A', '2B', '2C', '2D') THEN 'emergency'
           WHEN admimeth IN ('11', '12', '13') THEN 'planned'
           ELSE 'other'
       END AS admission_group
FROM build_spells
GROUP BY ALL
