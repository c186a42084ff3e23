SELECT admidate::DATE AS admission_date,
       CASE WHEN admimeth IN ('21', '22', '23', '24', '25', '28', '2A', '2B', '2C', '2D') THEN 'emergency'
            WHEN admimeth IN ('11', '12', '13') THEN 'planned'
            ELSE 'other' END AS admission_group,
       count(DISTINCT (hesid, spell)) AS admissions,
       count(DISTINCT (hesid, spell)) FILTER (admiage < 19) AS child_admissions
FROM conform_episodes
WHERE epiorder = 1
GROUP BY ALL
