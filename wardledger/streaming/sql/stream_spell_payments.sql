SELECT spell, hesid, hrgcode, spelend, category, final_payment FROM paid_spells
