-- Every bar's return over 1, 5 and 20 bars, where it has one.
WITH priced AS (
    SELECT ticker, date, close, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place
    FROM daily_history
    QUALIFY close > 0
)
SELECT own.ticker, own.date, horizon, later.close / own.close - 1 AS gain
FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM priced) own
JOIN priced later ON later.ticker = own.ticker AND later.place = own.place + horizon
