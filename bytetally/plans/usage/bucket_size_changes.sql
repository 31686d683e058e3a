-- uses: bucket_sizes
SELECT
    gcp_project, bucket_name, this.observation_date, this.size_gib,
    max(other.observation_date) FILTER (other.observation_date < this.observation_date) AS previous_date,
    this.size_gib - arg_max(other.size_gib, other.observation_date)
        FILTER (other.observation_date < this.observation_date) AS change_gib,
    this.size_gib - max(other.size_gib) FILTER (other.observation_date = this.observation_date - 7) AS change_7d_gib,
    avg(other.size_gib) FILTER (other.observation_date > this.observation_date - 30) AS avg_30d_gib
FROM bucket_sizes AS this JOIN bucket_sizes AS other USING (gcp_project, bucket_name)
WHERE other.observation_date <= this.observation_date
GROUP BY gcp_project, bucket_name, this.observation_date, this.size_gib
