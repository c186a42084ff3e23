WITH patients AS (
    SELECT tariff_year, sum(final_payment) AS paid,
           ceil(100 * row_number() OVER (PARTITION BY tariff_year ORDER BY paid DESC, hesid)
               / count(*) OVER (PARTITION BY tariff_year))::INTEGER AS band
    FROM paid_spells
    GROUP BY tariff_year, hesid
)
SELECT tariff_year, band, count(*) AS patients, sum(paid) AS band_total, min(paid) AS lowest_total,
       (sum(band_total) OVER (PARTITION BY tariff_year ORDER BY band))::DOUBLE
           / nullif(sum(band_total) OVER (PARTITION BY tariff_year), 0) AS cumulative_share
FROM patients
GROUP BY tariff_year, band
