SELECT v['spell']::BIGINT AS spell, v['hesid']::BIGINT AS hesid, v['epiorder'] AS epiorder, faults
FROM (
    SELECT map_from_entries(list((column_name, raw_value))) AS v,
           list(column_name || ' ' || violation ORDER BY column_no)
               FILTER (WHERE violation IS NOT NULL) AS faults
    FROM episode_cells
    WHERE origin = 'staged'
    GROUP BY row_id
    HAVING count(violation) > 0
)
