SELECT first_day::DATE AS discharge_month, count(hesid) AS paid_rows,
       count(DISTINCT hesid || '/' || spell) AS stays,
       coalesce(sum(final_payment), 0) AS total_payment
FROM generate_series(DATE '2017-04-01', DATE '2019-03-01', INTERVAL 1 MONTH) AS m (first_day)
    LEFT JOIN paid_spells ON date_trunc('month', spelend) = first_day
GROUP BY ALL
