-- Each feed message once, typed, with its outcome.
SELECT DISTINCT * EXCLUDE (origin, row_id, file_id, line_no, rejected),
       CASE
           WHEN msg_kind = 'put' AND NOT rejected THEN 'put'
           WHEN msg_kind = 'delete'
               AND hesid IS NOT NULL AND spell IS NOT NULL AND epiorder IS NOT NULL THEN 'delete'
           WHEN msg_kind IN ('put', 'delete') THEN 'invalid'
           ELSE 'unknown_kind'
       END AS outcome
FROM typed_episodes
WHERE origin = 'feed'
