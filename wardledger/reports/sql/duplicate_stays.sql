WITH persons AS (
    SELECT hesid, spell,
           if(hesid IN (SELECT hesid FROM clean_episodes GROUP BY ALL
                        HAVING count(DISTINCT dob::DATE) > 5),
              arg_min(dob::DATE || '/' || sex, (epiorder, dob::DATE, sex)), '') AS person
    FROM clean_episodes
    GROUP BY hesid, spell
), described AS (
    SELECT hesid, spell, person, spelstart, spelend, list_sort(list(hrgcode)) AS codes
    FROM build_spells JOIN persons USING (hesid, spell)
    GROUP BY ALL
)
SELECT hesid, again.spell, min(earlier.spell) AS duplicate_of, spelstart, spelend,
       (SELECT coalesce(sum(final_payment), 0) FROM paid_spells AS p
        WHERE p.hesid = again.hesid AND p.spell = again.spell) AS total_payment
FROM described AS again JOIN described AS earlier USING (hesid, person, spelstart, spelend, codes)
WHERE earlier.spell < again.spell
GROUP BY ALL
