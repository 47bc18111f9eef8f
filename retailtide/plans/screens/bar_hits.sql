-- Every bar with whether it is a hit, the hits among the five up to it, and its recency.
SELECT *,
       (count(*) FILTER (hit) OVER (PARTITION BY ticker ORDER BY date ROWS 4 PRECEDING))::INT AS hits,
       row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS recency
FROM (
    SELECT *, (i_buy_pow >= 1 AND i_buy_per_capita > 15 AND i_sell_per_capita > 5 AND low < up_level) IS TRUE AS hit
    FROM daily_history
)
