-- The price rows that can be read, typed. Revisions have no period yet.
WITH chosen AS (
    SELECT *,
           [trim(regexp_replace(cell, '[£,]', '', 'g'), ' ') FOR cell IN [
               if(rtrim(outpatient, ' ') = '-', NULL, outpatient),
               if(rtrim(combined, ' ') = '-',
                  if(origin = 'written' AND sheet_year = 2018, '1', daycase), combined),
               if(rtrim(combined, ' ') = '-', elective, combined),
               nonelective,
               per_day,
               if(upper(rtrim(ssem_flag, ' ')) = 'NO', NULL, ssem_price)
           ]] AS money_texts,
           [trim(elective_trim, ' '), trim(nonelective_trim, ' ')] AS day_texts,
           if(upper(rtrim(ssem_flag, ' ')) = 'NO', NULL, trim(replace(ssem_pct, '%', ''), ' '))
               AS pct
    FROM sheet_rows
), parsed AS (
    SELECT *,
           [CASE WHEN t IN ('', '-') THEN 0
                 WHEN regexp_full_match(t, '[+-]?\d+(\.\d+)?') THEN try_cast(t AS DECIMAL(19, 4))
            END FOR t IN money_texts] AS money,
           [CASE WHEN t IN ('', '-') THEN 0::SMALLINT
                 WHEN regexp_full_match(t, '[+-]?\d+') THEN try_cast(t AS SMALLINT)
            END FOR t IN day_texts] AS trims
    FROM chosen
)
SELECT origin, sheet_year, row_no, revision_id, published_at, effective_from,
       upper(rtrim(hrg, ' ')) AS hrgcode,
       make_date(sheet_year, 4, 1)::TIMESTAMP AS dt_effect,
       make_date(sheet_year + 1, 4, 1)::TIMESTAMP AS dt_expire,
       money[1] AS trf_outp, money[2] AS trf_dayc, money[3] AS trf_oelec, money[4] AS trf_nelec,
       trims[1] AS trim_oelec, trims[2] AS trim_nelec, money[5] AS trim_pay,
       upper(rtrim(ssem_flag, ' ')) AS ssem_valid, try_cast(pct AS DOUBLE) / 100 AS ssem_pc,
       money[6] AS trf_ssem
FROM parsed
WHERE length(rtrim(hrg, ' ')) <= 6
    AND coalesce(length(rtrim(ssem_flag, ' ')), 0) <= 3
    AND list_count(money) = list_count(money_texts)
    AND list_count(trims) = list_count(day_texts)
    AND (pct IS NULL OR regexp_full_match(pct, '[+-]?\d+(\.\d+)?'))
