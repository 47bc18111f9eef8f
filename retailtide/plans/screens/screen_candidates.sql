-- uses: passing_quotes, type_snapshots
SELECT screen, ticker, i_buy_pow, i_buy_per_capita, i_sell_per_capita,
       (row_number() OVER (PARTITION BY screen ORDER BY i_buy_pow, ticker))::INT AS "position"
FROM passing_quotes
WHERE ts = (SELECT max(ts) FROM type_snapshots)
