SELECT tariff_year, category, pct, len(amounts) AS paid_rows,
       amounts[ceil(paid_rows * pct / 100)::BIGINT] AS payment_estimate
FROM (
    SELECT tariff_year, category, list_sort(list(final_payment)) AS amounts,
           unnest([25, 50, 75, 90, 99]) AS pct
    FROM paid_spells
    GROUP BY tariff_year, category
)
