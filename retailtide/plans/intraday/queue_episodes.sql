WITH sided AS (
    SELECT t.ticker, date, ts, CASE last_price WHEN up_level THEN 'buy' WHEN down_level THEN 'sell' END AS side
    FROM tick_history t JOIN daily_history d ON d.ticker = t.ticker AND date = ts::DATE
    WHERE last_price IS NOT NULL
), runs AS (
    SELECT *, lead(ts) OVER same_day AS next_ts,
           row_number() OVER same_day - row_number() OVER (PARTITION BY ticker, date, side ORDER BY ts) AS run
    FROM sided
    WINDOW same_day AS (PARTITION BY ticker, date ORDER BY ts)
)
SELECT ticker, min(ts) AS start_ts, max(ts) AS end_ts, side, count(*) AS ticks,
       first(next_ts ORDER BY ts DESC) AS broken_ts
FROM runs
WHERE side IS NOT NULL
GROUP BY ticker, date, side, run
