-- uses: quote_versions
SELECT raw_ticker AS ticker, download, "time", trade_type, market,
       CASE WHEN k.ticker IS NULL THEN 'bad_ticker'
            WHEN k.ts IS NULL THEN 'bad_download'
            ELSE 'conflict' END AS reason
FROM keyed_snapshots k
WHERE k.ticker IS NULL OR k.ts IS NULL OR ordinary AND EXISTS (
    SELECT 1 FROM quote_versions v WHERE v.ticker = k.ticker AND v.ts = k.ts AND versions > 1
)
