-- uses: jalali_calendar
-- Raw feed rows beside their key, their time in seconds and whether their category is ordinary.
SELECT s.ticker AS raw_ticker, download, "time",
       nullif(regexp_replace(s.ticker, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'), '') AS ticker,
       c.date + TRY_CAST(download[12:] AS TIME) AS ts,
       c.date,
       CASE WHEN regexp_full_match("time", '([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN epoch(TRY_CAST("time" AS TIME))::INT END AS time_sec,
       trade_type, market,
       CASE WHEN isfinite(COLUMNS(s.* EXCLUDE (ticker, download, "time", trade_type, market, name)))
            THEN COLUMNS(s.* EXCLUDE (ticker, download, "time", trade_type, market, name)) END AS "\0",
       coalesce(trade_type, '') NOT IN ('بلوکی', 'عمده') AND coalesce(market, '') NOT IN (
           'صندوق قابل معامله', 'حق تقدم بورس', 'حق تقدم فرابورس', 'حق تقدم پایه'
       ) AS ordinary
FROM market_snapshots s
LEFT JOIN jalali_calendar c
    ON c.jalali_date = regexp_extract(download, '^(.{10}) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$', 1)
