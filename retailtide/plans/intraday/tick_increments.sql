SELECT ticker, ts, lag(ts) OVER same_day AS previous_ts,
       volume - coalesce(lag(volume IGNORE NULLS) OVER same_day, 0) AS volume_added,
       i_entered_money::BIGINT - coalesce(lag(i_entered_money IGNORE NULLS) OVER same_day, 0) AS money_added
FROM tick_history
WINDOW same_day AS (PARTITION BY ticker, ts::DATE ORDER BY ts)
