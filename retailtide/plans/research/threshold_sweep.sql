-- uses: forward_returns, bar_hits
WITH grid AS (
    SELECT *
    FROM unnest([1, 1.25, 1.5, 2, 3]::DOUBLE[]) p(min_power), unnest([10, 15, 20, 30]) b(min_buy),
         unnest([3, 4, 5]) h(min_hits), unnest([true, false]) l(at_limit)
), bars AS (
    SELECT *
    FROM bar_hits LEFT JOIN (SELECT * FROM forward_returns WHERE horizon = 5) USING (ticker, date)
    WHERE i_sell_per_capita > 10 AND low < up_level
)
SELECT grid.*, count(ticker) AS signals, count(gain) AS measured, avg(gain) AS mean_return
FROM grid LEFT JOIN bars
    ON i_buy_pow >= min_power AND i_buy_per_capita > min_buy AND hits >= min_hits
   AND ("last" = up_level) = at_limit
GROUP BY ALL
