SELECT hesid, spell, hrgcode, spelend, speldur,
       CASE
           WHEN hrgcode NOT IN (SELECT hrgcode FROM load_tariff_history) THEN 'unknown_hrg'
           WHEN (hesid, spell, hrgcode) IN (SELECT (hesid, spell, hrgcode) FROM priced_spells)
               THEN 'null_payment'
           ELSE 'no_tariff_in_force'
       END AS reason
FROM build_spells ANTI JOIN paid_spells USING (hesid, spell, hrgcode)
