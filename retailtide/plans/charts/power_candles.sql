-- uses: charted_candles
SELECT ticker, date, COLUMNS('open|high|low|close')::FLOAT, volume
FROM charted_candles
WHERE metric = 'i_buy_pow'
