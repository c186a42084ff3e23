SELECT hesid, spell, column_name, violation, raw_value
FROM episode_cells JOIN typed_episodes USING (origin, row_id)
WHERE origin = 'staged' AND violation IS NOT NULL
