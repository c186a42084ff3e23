SELECT msg_id, sent_at, outcome, hesid, spell, epiorder FROM message_outcomes
