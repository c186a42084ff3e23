WITH totals AS (
    SELECT hesid, spell, hrgcode, sum(final_payment) AS spell_total FROM paid_spells GROUP BY ALL
), care AS (
    SELECT hesid, spell, hrgcode, epiorder, spell_total,
           greatest(max(epiend)::DATE - min(epistart)::DATE, 1) AS care_days
    FROM clean_episodes JOIN totals USING (hesid, spell, hrgcode)
    GROUP BY ALL
), dues AS (
    SELECT *, sum(care_days) OVER (PARTITION BY hesid, spell, hrgcode) AS all_days,
           sum(care_days) OVER (PARTITION BY hesid, spell, hrgcode ORDER BY epiorder) AS days,
           (spell_total * 10000)::HUGEINT AS units,
           sign(units) * ((abs(units) * days * 10 // all_days + 5) // 10) AS due
    FROM care
)
SELECT hesid, spell, hrgcode, epiorder, care_days, spell_total,
       (due - lag(due, 1, 0) OVER (PARTITION BY hesid, spell, hrgcode ORDER BY epiorder))
           ::DECIMAL(30, 0) * 0.0001 AS episode_payment
FROM dues
