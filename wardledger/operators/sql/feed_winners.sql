-- For each horizon and episode key, the newest usable message sent before it.
SELECT basis, m.*
FROM message_outcomes AS m JOIN feed_horizons ON sent_at < horizon
WHERE outcome IN ('put', 'delete')
QUALIFY 1 = row_number() OVER (
    PARTITION BY basis, hesid, spell, epiorder ORDER BY sent_at DESC, msg_id DESC)
