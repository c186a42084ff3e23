-- The typed staged episodes, rejected ones too.
SELECT * EXCLUDE (origin, row_id, msg_id, sent_at, msg_kind, file_id, line_no)
FROM typed_episodes
WHERE origin = 'staged'
