WITH histories AS (
    SELECT ticker, date, list(i_buy_pow::DOUBLE) OVER (PARTITION BY ticker ORDER BY date) AS so_far
    FROM daily_history
    WHERE i_buy_pow IS NOT NULL
), smoothed AS (
    SELECT ticker, date,
           list_reduce(so_far, lambda mean, power: mean + 2 / 6 * (power - mean)) AS fast,
           list_reduce(so_far, lambda mean, power: mean + 2 / 43 * (power - mean)) AS slow
    FROM histories
)
SELECT ticker, date, fast, slow,
       CASE above - lag(above) OVER (PARTITION BY ticker ORDER BY date)
            WHEN 1 THEN 'up' WHEN -1 THEN 'down' END AS crossing
FROM (SELECT *, (fast - slow > 1e-6)::INT AS above FROM smoothed)
