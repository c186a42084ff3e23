WITH names AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS column_no FROM (DESCRIBE staged_episodes)
)
SELECT names.*,
       count(row_id) - count(raw_value) AS null_values,
       count(*) FILTER (violation <> 'missing') AS unreadable_values,
       count(*) FILTER (kind IN ('tiny', 'small') AND trim(raw_value, ' ') IN ('', '-'))
           AS silent_zeros,
       count(DISTINCT raw_value) AS distinct_values,
       max(length(raw_value))::INTEGER AS max_length
FROM names LEFT JOIN episode_cells AS c ON c.column_no = names.column_no AND origin = 'staged'
GROUP BY ALL
