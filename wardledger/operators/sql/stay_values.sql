-- The episodes of clean stays with their stay's values, for each basis on which stays are built:
-- as staged, as amended up to a horizon, and as delivered in files.
SELECT basis, hesid, spell, epiorder, hrgcode, epiend,
       first_value(e.admiage) OVER stay AS admiage,
       first_value(admidate) OVER stay AS spelstart,
       last_value(epiend) OVER stay AS spelend,
       first_value(e.admimeth) OVER stay AS admimeth,
       first_value(e.classpat) OVER stay AS classpat
FROM (
    SELECT 'staged' AS basis, * FROM staged_rows
    UNION ALL BY NAME
    SELECT * FROM amended_episodes
    UNION ALL BY NAME
    SELECT 'delivered' AS basis, false AS rejected, *
    FROM import_extract_files
    WHERE file_id IN (SELECT file_id FROM admit_extract_files WHERE status = 'loaded')
) AS e
WINDOW stay AS (
    PARTITION BY basis, hesid, spell
    ORDER BY epiorder, epiend, admidate, e.admimeth, e.admiage, e.classpat NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY NOT bool_or(rejected) OVER stay
