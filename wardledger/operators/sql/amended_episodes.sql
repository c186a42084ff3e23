-- For each horizon, the staged rows that no message has replaced, and the winning puts.
SELECT s.*
FROM (SELECT unnest((SELECT list(basis) FROM feed_horizons)) AS basis, * FROM staged_rows) AS s
    ANTI JOIN feed_winners USING (basis, hesid, spell, epiorder)
UNION ALL BY NAME
SELECT *, false AS rejected FROM feed_winners WHERE outcome = 'put'
