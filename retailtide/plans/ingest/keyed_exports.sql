-- uses: jalali_calendar
-- The distinct exported bars that have a valid key.
SELECT * FROM (
    SELECT DISTINCT regexp_replace(ticker, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS ticker,
           date, e.* EXCLUDE (ticker, jalali_date)
    FROM bar_exports e JOIN jalali_calendar USING (jalali_date)
)
WHERE ticker <> ''
