SELECT spell, hesid, hrgcode, category FROM priced_spells
