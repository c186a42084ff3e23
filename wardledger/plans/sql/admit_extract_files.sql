WITH files AS (
    SELECT file_id,
           list(line_text ORDER BY line_no) FILTER (WHERE line_no <> 1 AND line_text <> '')
               AS content,
           coalesce(len(content), 0) AS data_lines,
           data_lines - count(good.hesid) AS bad_lines
    FROM extract_lines LEFT JOIN import_extract_files AS good USING (file_id, line_no)
    GROUP BY file_id
), compared AS (
    SELECT f.file_id, f.data_lines, f.bad_lines, min(earlier.file_id) AS copy_of
    FROM files AS f
        LEFT JOIN files AS earlier ON earlier.content = f.content AND earlier.file_id < f.file_id
    GROUP BY ALL
)
SELECT *,
       CASE WHEN data_lines = 0 THEN 'empty' WHEN copy_of IS NOT NULL THEN 'copy'
            WHEN bad_lines > 0 THEN 'refused' ELSE 'loaded' END AS status
FROM compared
