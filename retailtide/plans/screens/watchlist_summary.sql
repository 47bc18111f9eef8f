-- uses: list_members, bar_hits
SELECT list_name, count(*) AS members, count(date) AS known, count(*) FILTER (hits >= 4) AS confirmed,
       sum(i_entered_money)::BIGINT AS entered_money,
       first(ticker ORDER BY i_buy_pow DESC, ticker) FILTER (i_buy_pow IS NOT NULL) AS top_ticker,
       max(i_buy_pow) AS top_power
FROM list_members LEFT JOIN (SELECT * FROM bar_hits WHERE recency = 1) USING (ticker)
GROUP BY list_name
