SELECT hesid, spell, epiorder, hrgcode, admiage, admidate, epiend, admimeth, classpat
FROM conform_episodes
