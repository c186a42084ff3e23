SELECT spell, hesid, hrgcode, tariff_year, category, final_payment
FROM priced_variants
WHERE basis = 'delivered' AND final_payment IS NOT NULL
