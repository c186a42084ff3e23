SELECT horizon::DATE AS cutoff_date, date_trunc('month', spelend)::DATE AS discharge_month,
       count(*) AS paid_rows, sum(final_payment) AS total_payment
FROM priced_variants JOIN feed_horizons USING (basis)
WHERE basis <> 'merged' AND spelend < horizon AND final_payment IS NOT NULL
GROUP BY ALL
