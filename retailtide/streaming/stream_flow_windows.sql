-- uses: list_members
SELECT window_start, count(*) AS tickers, count(*) FILTER (t.i_buy_pow >= 1.5) AS strong_tickers,
       avg(i_buy_per_capita) / nullif(avg(i_sell_per_capita), 0) AS i_buy_pow,
       avg(i_buy_per_capita) AS i_buy_per_capita,
       avg(i_sell_per_capita) AS i_sell_per_capita,
       sum(i_entered_money)::BIGINT AS i_entered_money
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, ts) AS window_start
    FROM tick_history
    WHERE ticker NOT IN (SELECT ticker FROM list_members WHERE list_name = 'excluded')
    QUALIFY ts = max(ts) OVER (PARTITION BY ticker, window_start)
) t
GROUP BY window_start
