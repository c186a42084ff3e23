-- The raw episode rows of all three inputs, each as a list of 34 texts.
SELECT row_number() OVER () AS row_id, *
FROM (
    SELECT 'staged' AS origin, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells
    FROM staged_episodes
    UNION ALL BY NAME
    SELECT 'feed' AS origin, msg_id, sent_at, msg_kind,
           list_value(UNPACK(COLUMNS(* EXCLUDE (msg_id, sent_at, msg_kind))::VARCHAR)) AS cells
    FROM episode_feed
    UNION ALL BY NAME
    SELECT 'file' AS origin, file_id, line_no,
           [nullif(field, '') FOR field IN string_split(line_text, '|')] AS cells
    FROM extract_lines
    WHERE line_no <> 1 AND len(string_split(line_text, '|')) = 34
)
