SELECT hesid, spell, epiorder, admiage, spelstart, admimeth, classpat FROM episode_spell_values
