-- uses: buy_candles, sell_candles
SELECT ticker, date,
       b.open AS buy_open, b.high AS buy_high, b.low AS buy_low, b.close AS buy_close,
       s.open AS sell_open, s.high AS sell_high, s.low AS sell_low, s.close AS sell_close,
       coalesce(b.volume, s.volume) AS volume
FROM buy_candles b FULL JOIN sell_candles s USING (ticker, date)
