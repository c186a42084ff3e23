WITH differences AS (
    SELECT date_trunc('month', epiend)::DATE AS end_month,
           unnest(['epidur', 'elecdur_calc', 'admiage', 'endage']) AS column_name,
           abs(unnest([
               epidur - (epiend::DATE - epistart::DATE),
               elecdur_calc - (admidate::DATE - elecdate::DATE),
               admiage - year(admidate) + year(dob)
                   + (strftime(admidate, '%m%d') < strftime(dob, '%m%d'))::INTEGER,
               endage - year(epiend) + year(dob)
                   + (strftime(epiend, '%m%d') < strftime(dob, '%m%d'))::INTEGER
           ])) AS difference
    FROM conform_episodes
)
SELECT end_month, column_name, count(difference) AS rows_checked,
       count(*) FILTER (difference > 0) AS rows_wrong, max(difference)::INTEGER AS max_difference
FROM differences
GROUP BY ALL
