SELECT row_number() OVER (ORDER BY hesid, spell, hrgcode) AS spid, * FROM build_spells
