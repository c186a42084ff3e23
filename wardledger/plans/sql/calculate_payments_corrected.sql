SELECT spell, hesid, hrgcode, category, final_payment
FROM priced_variants
WHERE price_list = 'corrected' AND final_payment IS NOT NULL
