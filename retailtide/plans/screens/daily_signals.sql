-- uses: bar_hits, screen_rules
SELECT date, screen, ticker, i_buy_pow, hits,
       lag(recency) OVER (PARTITION BY screen, ticker ORDER BY date) IS DISTINCT FROM recency + 1 AS fresh
FROM bar_hits JOIN screen_rules ON i_buy_pow >= min_power AND ("last" = up_level) = at_limit
WHERE i_buy_per_capita > 15 AND i_sell_per_capita > 10 AND low < up_level AND hits >= 4
