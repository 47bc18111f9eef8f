-- uses: passing_quotes, bar_hits
SELECT ts, screen, q.ticker, q.i_buy_pow, arg_max(b.hits, b.date) AS hits
FROM passing_quotes q JOIN bar_hits b ON b.ticker = q.ticker AND b.date < q.date
GROUP BY ALL
HAVING arg_max(b.hits, b.date) >= 4
