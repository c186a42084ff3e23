SELECT hesid, spell, epiorder, epiend, spelend FROM episode_spell_values
