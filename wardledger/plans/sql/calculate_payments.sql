-- All but the surrogate key.
SELECT spell, hesid, final_payment FROM paid_spells
