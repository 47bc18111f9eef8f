-- uses: quote_versions, screen_rules, bar_hits
WITH judged AS (
    SELECT *, (vol_buy_r / nullif(no_buy_r, 0)) / nullif(vol_sell_r / nullif(no_sell_r, 0), 0) AS power
    FROM quote_versions
    WHERE vol_buy_r * final / nullif(no_buy_r, 0) / 1e7 > 15
      AND vol_sell_r * final / nullif(no_sell_r, 0) / 1e7 > 10
      AND low < day_ul
)
SELECT date, screen, ticker, min(ts) AS first_ts, max(ts) AS last_ts, max(power) AS peak_power
FROM judged q JOIN screen_rules ON power >= min_power AND (close = day_ul) = at_limit
WHERE (SELECT arg_max(hits, b.date) FROM bar_hits b WHERE b.ticker = q.ticker AND b.date < q.date) >= 4
GROUP BY ALL
