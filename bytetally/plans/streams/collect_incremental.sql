-- uses: collect_snapshots
SELECT * FROM collect_snapshots
