SELECT hesid, spell, epiorder,
       upper(rtrim(hrgcode, ' ')) AS hrgcode, upper(rtrim(admimeth, ' ')) AS admimeth
FROM staged_episodes
