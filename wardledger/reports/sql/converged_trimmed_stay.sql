WITH RECURSIVE trimmed AS (
    SELECT hrgcode, count(*) AS spell_rows, list(speldur) AS kept, 0 AS rounds
    FROM build_spells
    WHERE speldur >= 1
    GROUP BY hrgcode
    UNION ALL
    SELECT hrgcode, spell_rows, [d FOR d IN kept IF d <= most], rounds + 1
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_pop(kept) + 1e-9 AS most FROM trimmed)
    WHERE list_max(kept) > most
)
SELECT hrgcode, spell_rows, len(kept) AS kept_rows, rounds, list_avg(kept) AS mean_days,
       list_stddev_pop(kept) AS sd_days, list_max(kept) AS max_days
FROM trimmed
QUALIFY rounds = max(rounds) OVER (PARTITION BY hrgcode)
