-- The episodes of the stays that have no rejected row.
SELECT * EXCLUDE (rejected)
FROM staged_rows
QUALIFY NOT bool_or(rejected) OVER (PARTITION BY hesid, spell)
