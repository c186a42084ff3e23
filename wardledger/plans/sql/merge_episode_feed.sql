SELECT hesid, spell, epiorder, hrgcode, admiage, admidate, epiend, admimeth, classpat, msg_id
FROM amended_episodes
WHERE basis = 'merged' AND NOT rejected
