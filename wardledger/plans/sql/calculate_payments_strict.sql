SELECT *, max(rows_failed) OVER () = 0 AS published
FROM (
    SELECT if(source_table = 'staged_episodes', 'episodes', 'sheets') AS check_name,
           sum(rows_read)::BIGINT AS rows_checked, sum(rows_rejected)::BIGINT AS rows_failed
    FROM preprocess_stage
    GROUP BY ALL
    UNION ALL
    SELECT 'payments', count(*), count(*) - count(final_payment) FROM priced_spells
)
