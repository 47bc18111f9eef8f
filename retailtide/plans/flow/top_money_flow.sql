SELECT date, side,
       (row_number() OVER (w ORDER BY abs(i_entered_money::BIGINT) DESC, ticker))::INT AS "position",
       ticker, i_entered_money, i_entered_money / (sum(i_entered_money) OVER w)::DOUBLE AS share
FROM (SELECT *, if(i_entered_money > 0, 'in', 'out') AS side FROM daily_history WHERE i_entered_money <> 0)
WINDOW w AS (PARTITION BY date, side)
QUALIFY "position" <= 20
