SELECT spell, hesid, hrgcode, is_emergency, is_planned, is_under_19, is_ssem_code,
       is_under_2_days, is_same_day, is_day_class, category
FROM priced_spells
