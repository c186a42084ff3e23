SELECT period_label, label AS category, count(*) AS paid_rows, count(DISTINCT hesid) AS patients,
       sum(excess_days)::BIGINT AS excess_days, sum(base_price) AS base_total,
       sum(long_stay_payment) AS long_stay_total, sum(final_payment) AS total_payment
FROM (
    SELECT *, unnest([category, 'all']) AS label
    FROM (
        SELECT *, unnest([strftime(spelend, '%Y-%m'), tariff_year::VARCHAR, 'all']) AS period_label
        FROM paid_spells
    )
)
GROUP BY period_label, label
