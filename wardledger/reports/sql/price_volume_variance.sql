SELECT hrgcode,
       count(*) FILTER (side = '2017') AS rows_2017, count(*) FILTER (side = '2018') AS rows_2018,
       sum(if(side = '2017', final_payment, 0)) AS total_2017,
       sum(if(side = '2018', final_payment, 0)) AS total_2018,
       sum(if(side = 'carried', final_payment, 0)) AS total_at_2017_prices,
       total_at_2017_prices - total_2017 AS activity_effect,
       total_2018 - total_at_2017_prices AS price_effect
FROM (
    SELECT *, if(price_list = 'written', tariff_year::VARCHAR, price_list) AS side
    FROM priced_variants
    WHERE basis = 'staged' AND final_payment IS NOT NULL
)
GROUP BY hrgcode
HAVING rows_2017 + rows_2018 > 0
