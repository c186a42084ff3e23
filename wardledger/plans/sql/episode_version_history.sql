WITH usable AS (
    SELECT hesid, spell, epiorder, msg_id, sent_at, outcome, hrgcode, epiend,
           list_value(UNPACK(COLUMNS(* EXCLUDE (msg_id, sent_at))::VARCHAR)) AS content
    FROM message_outcomes
    WHERE outcome IN ('put', 'delete')
), changes AS (
    SELECT * FROM usable
    QUALIFY outcome = 'delete' OR content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY hesid, spell, epiorder ORDER BY sent_at, msg_id)
)
SELECT hesid, spell, epiorder,
       (count(*) FILTER (outcome = 'put') OVER episode)::INTEGER AS version_no,
       msg_id, hrgcode, epiend, sent_at AS valid_from, lead(sent_at) OVER episode AS valid_to
FROM changes
WINDOW episode AS (PARTITION BY hesid, spell, epiorder ORDER BY sent_at, msg_id)
QUALIFY outcome = 'put'
