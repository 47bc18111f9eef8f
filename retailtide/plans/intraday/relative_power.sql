SELECT ticker, t.ts, t.i_buy_pow, m.ts AS market_ts, m.i_buy_pow AS market_power,
       t.i_buy_pow::DOUBLE / nullif(m.i_buy_pow, 0) AS relative_power
FROM tick_history t
ASOF LEFT JOIN (SELECT * FROM basket_history WHERE basket = 'market' AND i_buy_pow IS NOT NULL) m
    ON t.ts::DATE = m.ts::DATE AND t.ts >= m.ts
