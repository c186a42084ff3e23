WITH facts AS (
    SELECT hesid, spell,
           unnest(['admiage', 'admidate', 'admimeth', 'classpat']) AS column_name,
           unnest([e.admiage::VARCHAR, admidate::VARCHAR, e.admimeth, e.classpat::VARCHAR]) AS own,
           unnest([s.admiage::VARCHAR, spelstart::VARCHAR, s.admimeth, s.classpat::VARCHAR]) AS kept
    FROM clean_episodes AS e
        JOIN (SELECT DISTINCT * EXCLUDE (hrgcode) FROM build_spells) AS s USING (hesid, spell)
)
SELECT hesid, spell, column_name, count(DISTINCT [own]) AS distinct_values,
       count(*) AS episode_rows,
       count(*) FILTER (own IS DISTINCT FROM kept) AS overruled_rows
FROM facts
GROUP BY hesid, spell, column_name
HAVING distinct_values > 1
