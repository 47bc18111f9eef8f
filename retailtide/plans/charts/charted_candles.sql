-- uses: session_candles, ticker_sessions
-- Of each ticker's 60 newest sessions, the candles that have a value and a daily bar.
SELECT ticker, date, metric, c.open, c.high, c.low, c.close, volume
FROM session_candles c JOIN ticker_sessions USING (ticker, date) JOIN daily_history USING (ticker, date)
WHERE recency <= 60 AND observations > 0
