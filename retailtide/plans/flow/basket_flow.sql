-- uses: counted_quotes
SELECT list_name AS basket, ts, count(*) AS tickers,
       avg(i_buy_per_capita) / nullif(avg(i_sell_per_capita), 0) AS i_buy_pow,
       avg(i_buy_per_capita) AS i_buy_per_capita,
       avg(i_sell_per_capita) AS i_sell_per_capita,
       sum(i_entered_money) AS i_entered_money
FROM counted_quotes JOIN list_members USING (ticker)
WHERE list_name <> 'excluded'
GROUP BY list_name, ts
