WITH waits AS (
    SELECT admission_date,
           admission_date - (min(elecdate) FILTER (elecdate >= '1900-01-01'))::DATE AS wait
    FROM stay_list JOIN clean_episodes USING (hesid, spell)
    WHERE admission_group = 'planned'
    GROUP BY hesid, spell, admission_date
)
SELECT date_trunc('month', admission_date)::DATE AS admission_month, count(*) AS planned_stays,
       count(*) FILTER (wait >= 0) AS known_waits, count(*) FILTER (wait > 126) AS over_18_weeks,
       avg(wait) FILTER (wait >= 0) AS mean_wait,
       list_sort(list(wait) FILTER (wait >= 0))[ceil(known_waits / 2)::BIGINT]::INTEGER
           AS median_wait,
       list_sort(list(wait) FILTER (wait >= 0))[ceil(9 * known_waits / 10)::BIGINT]::INTEGER
           AS p90_wait
FROM waits
GROUP BY admission_month
