-- uses: fault_episodes
SELECT * EXCLUDE (episode_number, quiet_seconds) FROM fault_episodes
