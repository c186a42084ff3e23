WITH fences AS (
    SELECT *, len(lengths) AS spell_rows,
           lengths[ceil(spell_rows / 4)::BIGINT] AS lower_quartile,
           lengths[ceil(spell_rows / 2)::BIGINT] AS median_days,
           lengths[ceil(3 * spell_rows / 4)::BIGINT] AS upper_quartile,
           ceil(upper_quartile + 1.5 * (upper_quartile - lower_quartile))::INTEGER AS new_trim_point
    FROM (
        SELECT hrgcode, admission_group, list_sort(list(speldur)) AS lengths
        FROM build_spells NATURAL JOIN stay_list
        WHERE speldur >= 1
        GROUP BY ALL
    )
)
SELECT * EXCLUDE (lengths),
       len([d FOR d IN lengths IF d > new_trim_point]) AS rows_above,
       list_sum([greatest(d - new_trim_point, 0) FOR d IN lengths])::BIGINT AS days_above
FROM fences
