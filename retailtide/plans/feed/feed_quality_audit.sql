-- uses: type_snapshots
SELECT ts,
       count(*) AS row_count,
       count(DISTINCT ticker) AS tickers,
       count(*) - count(DISTINCT t) AS repeated_rows,
       count(*) FILTER (
           vol_buy_r IS NULL OR vol_sell_r IS NULL OR no_buy_r IS NULL OR no_sell_r IS NULL
       ) AS missing_traders,
       count(*) FILTER (vol_buy_r + vol_buy_i <> volume OR vol_sell_r + vol_sell_i <> volume) AS unbalanced,
       count(*) FILTER (close > day_ul OR close < day_ll) AS beyond_limits,
       date_diff('second', lag(ts) OVER (PARTITION BY ts::DATE ORDER BY ts), ts) AS seconds_since_previous
FROM type_snapshots t
WHERE ts IS NOT NULL
GROUP BY ts
