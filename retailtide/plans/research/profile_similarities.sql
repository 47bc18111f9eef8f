-- The cosine of every two tickers' buyer-power profiles, by brute force.
WITH cells AS (
    SELECT ticker, date, CASE WHEN i_buy_pow > 0 THEN ln(i_buy_pow::DOUBLE) END AS x
    FROM daily_history
    WHERE date IN (SELECT DISTINCT date FROM daily_history ORDER BY date DESC LIMIT 60)
), units AS (
    SELECT ticker, date, x / sqrt(sum(x * x) OVER w) AS x
    FROM cells
    WHERE cells.x <> 0
    WINDOW w AS (PARTITION BY ticker)
    QUALIFY count(*) OVER w >= 20
)
SELECT a.ticker, b.ticker AS other, sum(a.x * b.x) AS similarity
FROM units a JOIN units b USING (date)
GROUP BY ALL
