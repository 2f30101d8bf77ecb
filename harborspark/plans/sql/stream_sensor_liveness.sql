-- uses: offline_episodes
SELECT * FROM offline_episodes
