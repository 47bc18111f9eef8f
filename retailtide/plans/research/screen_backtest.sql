-- uses: forward_returns, daily_signals
SELECT screen, horizon, count(*) AS signals, count(*) FILTER (gain > 0) AS winners,
       avg(gain) AS mean_return, median(gain) AS median_return, avg(market_gain) AS mean_market_return
FROM daily_signals
JOIN (SELECT *, avg(gain) OVER (PARTITION BY date, horizon) AS market_gain FROM forward_returns)
    USING (ticker, date)
GROUP BY screen, horizon
