WITH nights AS (
    SELECT *, unnest(range(admission_date, discharge_date, INTERVAL 1 DAY)) AS night
    FROM stay_list
    WHERE speldur > 0
)
SELECT hesid, own.spell, own.admission_date, own.discharge_date,
       count(DISTINCT other.spell) AS other_stays, count(DISTINCT night)::INTEGER AS shared_nights
FROM nights AS own JOIN nights AS other USING (hesid, night)
WHERE own.spell <> other.spell
GROUP BY ALL
