-- The true figures that the patient sketches estimate.
SELECT chapter, period_label, count(*) AS episode_rows, count(DISTINCT hesid) AS patients
FROM (
    SELECT *, unnest([strftime(epiend, '%Y-%m'), year(epiend - INTERVAL 3 MONTH)::VARCHAR, 'all'])
        AS period_label
    FROM (SELECT hesid, epiend, unnest([left(hrgcode, 1), 'all']) AS chapter FROM conform_episodes)
)
GROUP BY ALL
