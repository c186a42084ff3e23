WITH followed AS (
    SELECT code AS from_code, lead(code) OVER patient AS to_code,
           lead(admission_date) OVER patient - discharge_date AS gap,
           count(*) OVER (PARTITION BY code) AS stays
    FROM stay_list
    WHERE speldur >= 0
    WINDOW patient AS (PARTITION BY hesid ORDER BY admission_date, discharge_date, spell)
)
SELECT from_code, to_code, count(*) AS moves, avg(gap) AS mean_gap_days, moves / stays AS move_share
FROM followed
WHERE gap BETWEEN 0 AND 90
GROUP BY from_code, to_code, stays
