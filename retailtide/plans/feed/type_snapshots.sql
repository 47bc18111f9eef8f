-- uses: keyed_snapshots
SELECT * EXCLUDE (raw_ticker, download, "time", ordinary) FROM keyed_snapshots
