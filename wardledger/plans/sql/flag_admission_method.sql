SELECT spell, hesid, hrgcode, admimeth,
       admission_group = 'emergency' AS is_emergency, admission_group = 'planned' AS is_planned
FROM build_spells JOIN stay_list USING (hesid, spell)
