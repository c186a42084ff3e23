SELECT DISTINCT hesid, spell, spelstart, spelend, speldur FROM build_spells
