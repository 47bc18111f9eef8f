-- uses: counted_quotes
SELECT ts, count(*) AS tickers,
       avg(i_buy_per_capita) / nullif(avg(i_sell_per_capita), 0) AS i_buy_pow,
       avg(i_buy_per_capita) AS i_buy_per_capita,
       avg(i_sell_per_capita) AS i_sell_per_capita,
       sum(i_entered_money) AS i_entered_money
FROM counted_quotes
GROUP BY ts
