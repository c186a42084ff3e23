SELECT spell, hesid, hrgcode, speldur, trim_point, excess_days FROM priced_spells
