SELECT window_start, count(*) AS deliveries, count(DISTINCT msg_id) AS messages,
       count(DISTINCT msg_id) FILTER (outcome NOT IN ('put', 'delete')) AS unusable,
       count(DISTINCT msg_id) FILTER (outcome = 'delete') AS deletes,
       count(DISTINCT msg_id) FILTER (outcome = 'put' AND sent_at::DATE - epiend::DATE > 30)
           AS late_puts
FROM (SELECT msg_id, sent_at::DATE - unnest(range(7))::INTEGER AS window_start FROM episode_feed)
    JOIN message_outcomes USING (msg_id)
GROUP BY ALL
