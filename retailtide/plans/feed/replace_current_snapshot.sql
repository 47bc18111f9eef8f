-- uses: type_snapshots
SELECT * FROM type_snapshots WHERE ts = (SELECT max(ts) FROM type_snapshots)
