-- The logarithmic growth of each holding that changed from one day to the next.
-- uses: daily_usage
SELECT region, storage_class, ln(today.gibibytes / yesterday.gibibytes) AS growth
FROM daily_usage AS today JOIN daily_usage AS yesterday USING (gcp_project, bucket_name, region, storage_class)
WHERE yesterday.observation_date = today.observation_date - 1
    AND today.gibibytes > 0 AND yesterday.gibibytes > 0 AND today.gibibytes <> yesterday.gibibytes
