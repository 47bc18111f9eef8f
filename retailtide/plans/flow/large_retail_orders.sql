-- uses: clean_snapshots
WITH totals AS (
    SELECT ticker, date, ts, final, unnest(['buy', 'sell']) AS side,
           unnest([vol_buy_r, vol_sell_r]) AS all_shares, unnest([no_buy_r, no_sell_r]) AS all_traders
    FROM clean_snapshots
    WHERE in_session
), rises AS (
    SELECT ticker, ts, side, final, lag(ts) OVER w AS previous_ts,
           all_shares - lag(all_shares) OVER w AS shares, all_traders - lag(all_traders) OVER w AS traders
    FROM totals
    WINDOW w AS (PARTITION BY ticker, date, side ORDER BY ts)
)
SELECT ticker, ts, side, previous_ts, shares, traders, shares * final / nullif(traders, 0) / 1e7 AS per_capita
FROM rises
WHERE shares > 0 AND traders > 0 AND per_capita >= 100
