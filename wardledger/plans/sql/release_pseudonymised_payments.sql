WITH exact AS (
    SELECT *, strftime(spelend, '%Y-%m') AS month,
           count(DISTINCT hesid) OVER (PARTITION BY admiage, month) >= 5 AS is_exact
    FROM paid_spells
), banded AS (
    SELECT *,
           CASE WHEN admiage < 0 OR admiage > 120 THEN 'unknown' WHEN admiage < 19 THEN '0-18'
                WHEN admiage < 65 THEN '19-64' WHEN admiage < 85 THEN '65-84' ELSE '85-120'
           END AS band,
           CASE WHEN is_exact THEN 1
                WHEN count(DISTINCT hesid) OVER (PARTITION BY is_exact, band, month) >= 5 THEN 2
                ELSE 3
           END AS detail_level
    FROM exact
)
SELECT sha256('release|' || hesid) AS patient_token, detail_level,
       [admiage::VARCHAR, band, 'all'][detail_level] AS age_label,
       [month, month, tariff_year::VARCHAR][detail_level] AS period_label,
       hrgcode, category, final_payment
FROM banded
QUALIFY count(DISTINCT hesid) OVER (PARTITION BY age_label, period_label) >= 5
