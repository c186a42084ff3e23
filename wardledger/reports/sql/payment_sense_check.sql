SELECT (SELECT count(*) FROM staged_episodes) AS staged_rows,
       (SELECT count(*) FROM stay_list) AS clean_stays,
       (SELECT count(*) FROM withheld_stays) AS withheld_stays,
       (SELECT count(*) FROM build_spells) AS spell_rows,
       (SELECT avg((speldur = 0)::INTEGER) FROM stay_list) AS same_day_share,
       (SELECT max(speldur) FROM stay_list) AS max_speldur,
       count(*) AS paid_rows,
       count(DISTINCT (hesid, spell)) AS paid_stays,
       coalesce(sum(final_payment), 0) AS total_payment,
       coalesce(sum(long_stay_payment), 0) AS long_stay_total,
       max(final_payment) AS max_payment
FROM paid_spells
