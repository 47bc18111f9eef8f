-- uses: forward_returns
SELECT ticker, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN count(DISTINCT y) > 1 THEN corr(y, x) ** 2 END AS r_squared
FROM (
    SELECT ticker, CASE WHEN i_buy_pow > 0 THEN ln(i_buy_pow::DOUBLE) END AS x, gain AS y
    FROM daily_history JOIN forward_returns USING (ticker, date)
    WHERE horizon = 1 AND i_buy_pow > 0
)
GROUP BY ticker
HAVING points >= 20 AND count(DISTINCT x) > 1
