-- uses: forward_returns
WITH bars AS (
    SELECT *, CASE "last" WHEN up_level THEN 'buy' WHEN down_level THEN 'sell' END AS side,
           lead(side) OVER w AS next_side, lead(open) OVER w AS next_open
    FROM daily_history
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT side, (low = high) IS TRUE AS locked, (i_buy_pow >= 1.5) IS TRUE AS strong_buyers,
       count(*) AS queues,
       count(*) FILTER (next_side = side) AS queued_again,
       avg(next_open / close - 1) FILTER (next_open > 0) AS mean_opening_gap,
       avg(gain) AS mean_return
FROM bars JOIN forward_returns USING (ticker, date)
WHERE side IS NOT NULL AND horizon = 1
GROUP BY ALL
