-- The spell rows on each basis.
SELECT DISTINCT basis, spell, hesid, hrgcode, admiage, spelstart, spelend,
       (spelend::DATE - spelstart::DATE)::INTEGER AS speldur, admimeth, classpat
FROM stay_values
