SELECT ticker, date, max(ts) AS last_ts,
       arg_min(last_price, ts) AS open,
       max(last_price) AS high,
       min(last_price) AS low,
       arg_max(last_price, ts) AS "last",
       arg_max(COLUMNS('last_percent|volume'), ts),
       arg_max(COLUMNS('^i_'), ts)
FROM (SELECT *, ts::DATE AS date FROM tick_history) ANTI JOIN daily_history USING (ticker, date)
GROUP BY ticker, date
