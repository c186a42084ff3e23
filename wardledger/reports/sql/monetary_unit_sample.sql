WITH lined_up AS (
    SELECT tariff_year, hesid, spell, sum(final_payment) AS total_payment,
           sum(total_payment) OVER (PARTITION BY tariff_year ORDER BY hesid, spell) AS running_total
    FROM paid_spells
    GROUP BY tariff_year, hesid, spell
    HAVING total_payment > 0
), points AS (
    SELECT tariff_year, unnest(range(1, 400, 2))::INTEGER * max(running_total) AS times_400
    FROM lined_up
    GROUP BY tariff_year
)
SELECT lined_up.*, count(*)::INTEGER AS hits
FROM lined_up JOIN points USING (tariff_year)
WHERE times_400 > 400 * (running_total - total_payment) AND times_400 <= 400 * running_total
GROUP BY ALL
