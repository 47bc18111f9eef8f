WITH sides AS (
    SELECT ticker, ts, unnest(['buy', 'sell']) AS side,
           unnest([i_buy_per_capita, i_sell_per_capita]) AS per_capita
    FROM tick_history
), norms AS (
    SELECT ticker, side, median(per_capita::DOUBLE) AS typical, mad(per_capita::DOUBLE) AS spread
    FROM sides
    GROUP BY ticker, side
    HAVING count(per_capita) >= 20
)
SELECT ticker, ts, side, per_capita, typical, spread, (per_capita - typical) / nullif(spread, 0) AS score
FROM sides JOIN norms USING (ticker, side)
WHERE score >= 10
