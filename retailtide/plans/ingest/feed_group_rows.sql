-- uses: market_flow, basket_flow
-- The feed's market and large-cap rows in stored form.
SELECT basket, ts,
       if(isfinite(i_buy_pow), TRY_CAST(i_buy_pow AS FLOAT), NULL) AS i_buy_pow,
       TRY_CAST(round_even(i_buy_per_capita, 0) AS INT) AS i_buy_per_capita,
       TRY_CAST(round_even(i_sell_per_capita, 0) AS INT) AS i_sell_per_capita,
       TRY_CAST(round_even(i_entered_money, 0) AS INT) AS i_entered_money
FROM (SELECT 'market' AS basket, * FROM market_flow UNION ALL SELECT * FROM basket_flow WHERE basket = 'large')
