-- uses: history
SELECT * EXCLUDE (observation_date) REPLACE (strftime(observed_at, '%Y-%m-%d %H:%M:%S.%f') AS observed_at)
FROM history
