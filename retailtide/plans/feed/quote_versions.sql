-- uses: keyed_snapshots
-- The distinct ordinary rows of each key, and how many the key has.
SELECT *, count(*) OVER (PARTITION BY ticker, ts) AS versions
FROM (
    SELECT DISTINCT * EXCLUDE (raw_ticker, download, "time", ordinary)
    FROM keyed_snapshots
    WHERE ticker IS NOT NULL AND ts IS NOT NULL AND ordinary
)
