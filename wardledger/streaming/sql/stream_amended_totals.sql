SELECT date_trunc('month', spelend)::DATE AS discharge_month, category,
       count(*) AS paid_rows, sum(final_payment) AS total_payment
FROM priced_variants
WHERE basis = 'merged' AND final_payment IS NOT NULL
GROUP BY ALL
