-- The staged spell rows, priced by the staged sheets as written.
SELECT * FROM priced_variants WHERE basis = 'staged' AND price_list = 'written'
