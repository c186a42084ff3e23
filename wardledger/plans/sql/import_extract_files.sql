SELECT * EXCLUDE (origin, row_id, msg_id, sent_at, msg_kind, rejected)
FROM typed_episodes
WHERE origin = 'file' AND NOT rejected
