WITH grid AS (
    SELECT d::DATE AS discharge_date,
           unnest(['ssem', 'non-elective', 'daycase', 'outpatient', 'ord-elective', 'other'])
               AS category
    FROM generate_series(DATE '2017-04-01', DATE '2019-03-31', INTERVAL 1 DAY) AS t (d)
), daily AS (
    SELECT grid.*, count(final_payment) AS paid_rows, coalesce(sum(final_payment), 0) AS day_total
    FROM grid LEFT JOIN paid_spells AS p
        ON p.category = grid.category AND spelend::DATE = discharge_date
    GROUP BY ALL
)
SELECT *,
       sum(day_total) OVER (
           PARTITION BY category, discharge_date >= '2018-04-01' ORDER BY discharge_date
       ) AS year_to_date,
       sum(day_total) OVER (
           PARTITION BY category ORDER BY discharge_date RANGE INTERVAL 27 DAYS PRECEDING
       ) AS trailing_28_days
FROM daily
