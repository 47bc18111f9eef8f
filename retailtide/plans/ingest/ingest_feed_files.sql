-- uses: readable_lines as market_snapshots, ingest_intraday
SELECT * FROM ingest_intraday
