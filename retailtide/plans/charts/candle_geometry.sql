-- uses: price_candles
SELECT ticker, date, open, high, low, close, volume, direction,
       close::BIGINT - open AS body,
       high::BIGINT - CASE direction WHEN 'up' THEN close WHEN 'down' THEN open END AS upper_wick,
       low::BIGINT - CASE direction WHEN 'up' THEN open WHEN 'down' THEN close END AS lower_wick
FROM price_candles
