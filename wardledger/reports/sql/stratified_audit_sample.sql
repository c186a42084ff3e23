SELECT tariff_year, category, hesid, spell, hrgcode, sum(final_payment) AS total_payment,
       count(*) OVER (PARTITION BY tariff_year, category) AS stratum_size,
       stratum_size / ceil(stratum_size / 100) AS weight
FROM paid_spells
GROUP BY tariff_year, category, hesid, spell, hrgcode
QUALIFY ceil(stratum_size / 100) >= row_number() OVER (
    PARTITION BY tariff_year, category
    ORDER BY sha256('audit|' || hesid || '|' || spell || '|' || hrgcode))
