SELECT spell, hesid, hrgcode, tariff_year, category, final_payment
FROM priced_variants
WHERE price_list = 'extended' AND final_payment IS NOT NULL
