-- uses: screen_candidates, bar_hits
SELECT screen, ticker, i_buy_pow, i_buy_per_capita, i_sell_per_capita, hits,
       (row_number() OVER (PARTITION BY screen ORDER BY i_buy_pow, ticker))::INT AS "position"
FROM screen_candidates JOIN (
    SELECT ticker, arg_max(hits, date) AS hits
    FROM bar_hits
    WHERE date <= (SELECT max(date) FROM type_snapshots)
    GROUP BY ticker
) USING (ticker)
WHERE hits >= 4
