-- uses: forward_returns
WITH ranked AS (
    SELECT ticker, date, i_buy_pow,
           1 + 10 * (row_number() OVER (w ORDER BY i_buy_pow, ticker) - 1) // count(*) OVER w AS decile
    FROM daily_history
    WHERE i_buy_pow IS NOT NULL
    WINDOW w AS (PARTITION BY date)
)
SELECT date, decile::INT AS decile, count(*) AS bars, min(i_buy_pow) AS min_power, max(i_buy_pow) AS max_power,
       count(gain) AS measured, avg(gain) AS mean_return
FROM ranked LEFT JOIN (SELECT * FROM forward_returns WHERE horizon = 1) USING (ticker, date)
GROUP BY ALL
