WITH listings AS (
    SELECT hrgcode, dt_effect, dt_expire, count(*) AS tariff_rows, count(DISTINCT t) AS variants,
           flatten(list([trf_dayc, trf_oelec, trf_nelec, trim_oelec, trim_nelec, trim_pay]))
               AS needed,
           count(*) OVER (PARTITION BY hrgcode) AS years_listed
    FROM load_tariff_history AS t
    GROUP BY hrgcode, dt_effect, dt_expire
), hazards AS (
    SELECT *, unnest([
        if(tariff_rows > 1 AND variants = 1, 'repeated', NULL),
        if(variants > 1, 'conflicting', NULL),
        if(list_count(needed) < len(needed), 'null_value', NULL),
        if(list_contains(needed, 0), 'zero_value', NULL),
        if(years_listed = 1, 'one_year_only', NULL)
    ]) AS hazard
    FROM listings
)
SELECT h.hrgcode, year(dt_effect)::INTEGER AS tariff_year, hazard, tariff_rows,
       count(hesid) AS spell_rows
FROM hazards AS h
    LEFT JOIN build_spells AS s
        ON s.hrgcode = h.hrgcode AND dt_effect <= spelend AND spelend < dt_expire
WHERE hazard IS NOT NULL
GROUP BY ALL
