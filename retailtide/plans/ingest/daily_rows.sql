-- uses: quote_flow, type_snapshots
-- The bars of each date's last snapshot in stored form.
SELECT ticker, date,
       if(isfinite(i_buy_pow), TRY_CAST(i_buy_pow AS FLOAT), NULL) AS i_buy_pow,
       TRY_CAST(round_even(i_buy_per_capita, 0) AS INT) AS i_buy_per_capita,
       TRY_CAST(round_even(i_sell_per_capita, 0) AS INT) AS i_sell_per_capita,
       TRY_CAST(round_even(close, 0) AS INT) AS "last",
       TRY_CAST(close_percent AS FLOAT) AS last_percent,
       TRY_CAST(round_even(final, 0) AS INT) AS close,
       TRY_CAST(final_percent AS FLOAT) AS close_percent,
       TRY_CAST(round_even(volume, 0) AS BIGINT) AS volume,
       TRY_CAST(round_even(i_entered_money, 0) AS INT) AS i_entered_money,
       TRY_CAST(round_even(eps, 0) AS INT) AS eps,
       if(isfinite(i_buy_ratio), TRY_CAST(i_buy_ratio AS FLOAT), NULL) AS i_buy_ratio,
       if(isfinite(i_sell_ratio), TRY_CAST(i_sell_ratio AS FLOAT), NULL) AS i_sell_ratio,
       TRY_CAST(round_even(open, 0) AS INT) AS open,
       TRY_CAST(round_even(high, 0) AS INT) AS high,
       TRY_CAST(round_even(low, 0) AS INT) AS low,
       TRY_CAST(round_even(day_ul, 0) AS INT) AS up_level,
       TRY_CAST(round_even(day_ll, 0) AS INT) AS down_level
FROM quote_flow
WHERE in_session AND ts IN (SELECT max(ts) FROM type_snapshots GROUP BY date)
