SELECT hesid, spell, count(*) FILTER (rejected) AS rejected_rows,
       count(*) FILTER (NOT rejected) AS accepted_rows, bad_columns
FROM staged_rows JOIN (
    SELECT hesid, spell, list_sort(list(DISTINCT column_name)) AS bad_columns
    FROM episode_violations
    GROUP BY ALL
) USING (hesid, spell)
GROUP BY ALL
