SELECT hesid, spell, count(*)::INTEGER AS episodes_held,
       max(numepisodesinspell)::INTEGER AS episodes_expected,
       list_sort(list(epiorder)) = generate_series(1, episodes_expected) AS is_complete,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM feed_winners
WHERE basis = 'merged' AND outcome = 'put'
GROUP BY hesid, spell
