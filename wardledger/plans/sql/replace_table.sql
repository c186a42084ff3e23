SELECT spell, hesid, hrgcode, tariff_year, category, final_payment FROM paid_spells
