SELECT census_date, grid.admission_group,
       count(*) FILTER (admission_date = census_date) AS admissions,
       count(*) FILTER (discharge_date = census_date) AS discharges,
       count(*) FILTER (discharge_date > census_date) AS occupied
FROM (
    SELECT d::DATE AS census_date, unnest(['emergency', 'planned', 'other']) AS admission_group
    FROM generate_series(DATE '2017-04-01', DATE '2019-03-31', INTERVAL 1 DAY) AS t (d)
) AS grid
    LEFT JOIN stay_list AS s ON s.admission_group = grid.admission_group
        AND census_date BETWEEN admission_date AND discharge_date
GROUP BY ALL
