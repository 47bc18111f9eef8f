-- uses: quote_flow, type_snapshots
WITH recent AS (
    SELECT * FROM daily_history
    WHERE date <= (SELECT max(date) FROM type_snapshots)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 10
), history AS (
    SELECT ticker, count(*) AS hits FROM recent
    WHERE i_buy_pow >= 1 AND low < up_level AND i_buy_per_capita > 12 AND i_sell_per_capita > 5
    GROUP BY ticker
)
SELECT ticker, i_buy_pow, i_buy_per_capita, i_sell_per_capita, coalesce(history.hits, 0)::INT AS hits,
       nullif(concat_ws(',',
           if(i_buy_pow >= 1.25, NULL, 'power'), if(i_buy_per_capita > 20, NULL, 'buy'),
           if(i_sell_per_capita > 8, NULL, 'sell'), if(low < day_ul, NULL, 'locked'),
           if(close <> day_ul, NULL, 'limit'), if(history.hits >= 6, NULL, 'history')
       ), '') AS failed,
       failed IS NULL AS passed
FROM quote_flow LEFT JOIN history USING (ticker)
WHERE ts = (SELECT max(ts) FROM type_snapshots)
