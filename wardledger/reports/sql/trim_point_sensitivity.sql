SELECT trim_percent, tariff_year, category, count(*) AS paid_rows,
       count(*) FILTER (extra > 0) AS long_stay_rows, sum(extra)::BIGINT AS excess_days,
       coalesce(sum(extra * trim_pay), 0) AS long_stay_total,
       sum(base_price) + long_stay_total AS total_payment
FROM (
    SELECT *,
           if(is_flat, 0, greatest(speldur - floor(trim_percent * trim_point / 100)::INTEGER, 0))
               AS extra
    FROM (SELECT *, unnest([50, 75, 100, 125, 150]) AS trim_percent FROM paid_spells)
)
GROUP BY trim_percent, tariff_year, category
