SELECT ticker, ts, date_trunc('minute', ts) AS "minute",
       last_price, i_buy_pow, i_buy_per_capita, i_sell_per_capita, i_entered_money
FROM tick_history
QUALIFY ts::DATE = max(ts::DATE) OVER (PARTITION BY ticker)
