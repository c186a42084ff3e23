SELECT spell, hesid, hrgcode, excess_days, trim_pay, long_stay_payment FROM priced_spells
