WITH variants AS (
    SELECT *, count(*) AS copies FROM clean_episodes GROUP BY ALL
), breaks AS (
    SELECT hesid, spell FROM clean_episodes
    GROUP BY hesid, spell, epiorder
    QUALIFY max(epiend)::DATE <> lead(min(epistart)::DATE) OVER (
        PARTITION BY hesid, spell ORDER BY epiorder)
)
SELECT hesid, spell, sum(copies)::BIGINT AS episode_rows,
       count(DISTINCT epiorder) AS distinct_orders,
       max(copies) > 1 AS has_repeats,
       count(*) > distinct_orders AS has_order_tie,
       list_sort(list(DISTINCT epiorder)) <> generate_series(1, distinct_orders) AS has_order_gap,
       list(DISTINCT numepisodesinspell) <> [distinct_orders] AS has_wrong_count,
       count(broken) > 0 AS has_date_break
FROM variants LEFT JOIN (SELECT DISTINCT *, true AS broken FROM breaks) USING (hesid, spell)
GROUP BY hesid, spell
HAVING has_repeats OR has_order_tie OR has_order_gap OR has_wrong_count OR has_date_break
