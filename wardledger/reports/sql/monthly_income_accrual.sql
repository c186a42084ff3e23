WITH earnings AS (
    SELECT row_id, category, speldur, final_payment::DOUBLE / greatest(speldur, 1) AS earned,
           unnest(if(speldur > 0, range(spelstart::DATE, spelend::DATE, INTERVAL 1 DAY), [spelend]))
               AS earned_on
    FROM (SELECT row_number() OVER () AS row_id, * FROM paid_spells)
)
SELECT date_trunc('month', earned_on)::DATE AS care_month, category,
       count(DISTINCT row_id) AS paid_rows, count(*) FILTER (speldur > 0) AS nights,
       sum(earned) AS accrued
FROM earnings
GROUP BY ALL
