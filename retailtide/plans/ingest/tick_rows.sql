-- uses: quote_flow
-- The feed's ticks in stored form.
SELECT ticker, ts,
       TRY_CAST(round_even(close, 0) AS INT) AS last_price,
       if(isfinite(i_buy_pow), TRY_CAST(i_buy_pow AS FLOAT), NULL) AS i_buy_pow,
       TRY_CAST(round_even(i_buy_per_capita, 0) AS INT) AS i_buy_per_capita,
       TRY_CAST(round_even(i_sell_per_capita, 0) AS INT) AS i_sell_per_capita,
       TRY_CAST(round_even(i_entered_money, 0) AS INT) AS i_entered_money,
       if(isfinite(i_buy_ratio), TRY_CAST(i_buy_ratio AS FLOAT), NULL) AS i_buy_ratio,
       if(isfinite(i_sell_ratio), TRY_CAST(i_sell_ratio AS FLOAT), NULL) AS i_sell_ratio,
       TRY_CAST(close_percent AS FLOAT) AS last_percent,
       TRY_CAST(round_even(volume, 0) AS BIGINT) AS volume
FROM quote_flow
WHERE in_session
