SELECT *,
       close::DOUBLE / nullif(max(close) FILTER (basket = 'market') OVER (PARTITION BY date), 0) AS versus_market
FROM (
    SELECT basket, ts::DATE AS date,
           first(i_buy_pow ORDER BY ts) FILTER (i_buy_pow IS NOT NULL) AS open,
           max(i_buy_pow) AS high,
           min(i_buy_pow) AS low,
           first(i_buy_pow ORDER BY ts DESC) FILTER (i_buy_pow IS NOT NULL) AS close,
           first(i_entered_money ORDER BY ts DESC) FILTER (i_entered_money IS NOT NULL) AS entered_money
    FROM basket_history
    GROUP BY ALL
)
