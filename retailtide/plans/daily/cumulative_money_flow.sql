SELECT *, max(money_total) OVER (PARTITION BY ticker ORDER BY date) - money_total AS below_peak
FROM (
    SELECT ticker, date,
           coalesce(sum(i_entered_money) OVER (w ROWS 4 PRECEDING), 0)::BIGINT AS money_5,
           coalesce(sum(i_entered_money) OVER (w ROWS 41 PRECEDING), 0)::BIGINT AS money_42,
           coalesce(sum(i_entered_money) OVER w, 0)::BIGINT AS money_total
    FROM daily_history
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
