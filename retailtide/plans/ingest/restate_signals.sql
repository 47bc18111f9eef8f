-- uses: upsert_daily_bars, screen_rules
WITH both_histories AS (
    SELECT *, NULL AS action, 'old' AS age FROM stored_bars
    UNION ALL BY NAME
    SELECT *, 'new' AS age FROM upsert_daily_bars
), measured AS (
    SELECT *, round(avg(volume) OVER earlier)::BIGINT AS average_volume,
           count(*) FILTER (
               i_buy_pow >= 1 AND i_buy_per_capita > 15 AND i_sell_per_capita > 5 AND low < up_level
           ) OVER (PARTITION BY age, ticker ORDER BY date ROWS 4 PRECEDING) AS hits
    FROM both_histories
    WINDOW earlier AS (PARTITION BY age, ticker ORDER BY date ROWS BETWEEN 42 PRECEDING AND 1 PRECEDING)
), summary AS (
    SELECT age, ticker, date, action, average_volume, string_agg(screen, ',' ORDER BY screen) AS screens
    FROM measured LEFT JOIN screen_rules
      ON i_buy_pow >= min_power AND ("last" = up_level) = at_limit
     AND i_buy_per_capita > 15 AND i_sell_per_capita > 10 AND low < up_level AND hits >= 4
    GROUP BY ALL
)
SELECT n.ticker, n.date, n.action,
       o.average_volume AS old_average_volume, n.average_volume AS new_average_volume,
       o.screens AS old_screens, n.screens AS new_screens
FROM summary n LEFT JOIN summary o ON o.age = 'old' AND o.ticker = n.ticker AND o.date = n.date
WHERE n.age = 'new'
  AND (o.age IS NULL OR o.average_volume IS DISTINCT FROM n.average_volume
       OR o.screens IS DISTINCT FROM n.screens)
