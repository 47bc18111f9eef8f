-- uses: screen_candidates, ingest_daily
WITH recent AS (
    SELECT * FROM (SELECT * FROM daily_history UNION ALL BY NAME SELECT * FROM ingest_daily)
    WHERE date <= (SELECT max(date) FROM type_snapshots)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 5
), persistent AS (
    SELECT ticker, count(*)::INT AS hits
    FROM recent
    WHERE i_buy_pow >= 1 AND i_buy_per_capita > 15 AND i_sell_per_capita > 5 AND low < up_level
    GROUP BY ticker
    HAVING hits >= 4
)
SELECT screen, ticker, i_buy_pow, i_buy_per_capita, i_sell_per_capita, hits,
       (row_number() OVER (PARTITION BY screen ORDER BY i_buy_pow, ticker))::INT AS "position"
FROM screen_candidates JOIN persistent USING (ticker)
