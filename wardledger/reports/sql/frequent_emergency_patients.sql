WITH loads AS (
    SELECT hesid, admission_date,
           count(*) OVER (
               PARTITION BY hesid ORDER BY admission_date RANGE INTERVAL 364 DAYS PRECEDING
           ) AS recent
    FROM stay_list
    WHERE admission_group = 'emergency'
)
SELECT hesid, count(*) AS emergency_stays,
       min(admission_date) FILTER (recent >= 3) AS first_reached,
       max(recent) AS peak_load,
       first(admission_date ORDER BY recent DESC, admission_date) AS peak_date
FROM loads
GROUP BY hesid
HAVING peak_load >= 3
