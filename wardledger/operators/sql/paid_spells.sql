-- The paid rows.
SELECT * FROM priced_spells WHERE final_payment IS NOT NULL
