SELECT * FROM staged_episodes
