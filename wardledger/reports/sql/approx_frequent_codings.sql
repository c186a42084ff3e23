SELECT upper(diag_01) AS diagnosis, hrgcode, count(*) AS episodes_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_episodes
FROM conform_episodes
WHERE diag_01 IS NOT NULL
GROUP BY diagnosis, hrgcode
QUALIFY episodes_estimate >= 0.002 * total_episodes
