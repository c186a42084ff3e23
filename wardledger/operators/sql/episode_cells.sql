-- One row per raw episode row and column, with its tidied text and any violation.
WITH declared (column_no, column_name, kind, width, required) AS (
    VALUES
        (1, 'spell', 'id', NULL, true), (2, 'epiorder', 'small', NULL, true),
        (3, 'epistart', 'time', NULL, true), (4, 'epiend', 'time', NULL, true),
        (5, 'epitype', 'tiny', NULL, true), (6, 'sex', 'tiny', NULL, true),
        (7, 'bedyear', 'small', NULL, true), (8, 'epidur', 'small', NULL, false),
        (9, 'epistat', 'tiny', NULL, true), (10, 'spellbgin', 'tiny', NULL, false),
        (11, 'activage', 'small', NULL, true), (12, 'admiage', 'small', NULL, true),
        (13, 'admincat', 'tiny', NULL, true), (14, 'admincatst', 'tiny', NULL, false),
        (15, 'category', 'tiny', NULL, false), (16, 'dob', 'time', NULL, true),
        (17, 'endage', 'small', NULL, false), (18, 'ethnos', 'text', 2, true),
        (19, 'hesid', 'id', NULL, true), (20, 'leglcat', 'tiny', NULL, true),
        (21, 'lopatid', 'id', NULL, true), (22, 'natno', 'id', NULL, true),
        (23, 'natno_check', 'text', 1, true), (24, 'startage', 'small', NULL, false),
        (25, 'admidate', 'time', NULL, true), (26, 'admimeth', 'code', 2, true),
        (27, 'admisorc', 'small', NULL, true), (28, 'elecdate', 'time', NULL, true),
        (29, 'elecdur', 'small', NULL, false), (30, 'elecdur_calc', 'small', NULL, false),
        (31, 'classpat', 'tiny', NULL, false), (32, 'diag_01', 'text', 6, false),
        (33, 'numepisodesinspell', 'small', NULL, true), (34, 'hrgcode', 'code', 6, true)
), cells AS (
    SELECT * EXCLUDE (cells), unnest(cells) AS raw_value, generate_subscripts(cells, 1) AS column_no
    FROM raw_episodes
), tidied AS (
    SELECT *,
           CASE
               WHEN kind = 'text' THEN rtrim(raw_value, ' ')
               WHEN kind = 'code' THEN upper(rtrim(raw_value, ' '))
               WHEN kind <> 'time' AND trim(raw_value, ' ') IN ('', '-') THEN '0'
               ELSE trim(raw_value, ' ')
           END AS tidy
    FROM cells JOIN declared USING (column_no)
)
SELECT *,
       CASE
           WHEN raw_value IS NULL THEN if(required, 'missing', NULL)
           WHEN kind IN ('text', 'code') THEN if(length(tidy) > width, 'too_long', NULL)
           WHEN kind = 'time' THEN if(
               regexp_full_match(tidy, '\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
                   AND try_cast(tidy AS TIMESTAMP) >= '1753-01-01',
               NULL, 'malformed')
           WHEN NOT regexp_full_match(tidy, '[+-]?\d+') THEN 'malformed'
           WHEN try_cast(tidy AS BIGINT) IS NULL
               OR kind = 'tiny' AND try_cast(tidy AS BIGINT) NOT BETWEEN 0 AND 255
               OR kind = 'small' AND try_cast(tidy AS BIGINT) NOT BETWEEN -32768 AND 32767
               THEN 'out_of_range'
       END AS violation
FROM tidied
