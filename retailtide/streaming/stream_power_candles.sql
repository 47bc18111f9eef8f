-- uses: session_candles
SELECT ticker, date, COLUMNS('open|high|low|close')::FLOAT, observations
FROM session_candles
WHERE metric = 'i_buy_pow' AND observations > 0
