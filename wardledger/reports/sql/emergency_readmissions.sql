SELECT s.hesid, s.spell, s.discharge_date, r.spell AS readmission_spell,
       (r.admission_date - s.discharge_date)::INTEGER AS gap_days
FROM stay_list AS s
    LEFT JOIN stay_list AS r
        ON r.hesid = s.hesid AND r.speldur >= 0 AND r.admission_group = 'emergency'
        AND r.admission_date BETWEEN s.discharge_date AND s.discharge_date + 30
        AND (r.admission_date, r.discharge_date, r.spell)
            > (s.admission_date, s.discharge_date, s.spell)
WHERE s.speldur >= 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY s.hesid, s.spell ORDER BY r.admission_date, r.discharge_date, r.spell)
