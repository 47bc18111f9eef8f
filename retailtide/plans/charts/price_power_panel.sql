-- uses: price_candles, power_candles
SELECT ticker, date, p.open, p.high, p.low, p.close, p.volume,
       w.open AS power_open, w.high AS power_high, w.low AS power_low, w.close AS power_close
FROM price_candles p LEFT JOIN power_candles w USING (ticker, date)
