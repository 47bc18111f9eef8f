-- uses: list_members
SELECT *, (sum(rising - falling) OVER (ORDER BY date))::BIGINT AS advance_line
FROM (
    SELECT date, count(*) AS bars,
           count(*) FILTER (close_percent > 0) AS rising,
           count(*) FILTER (close_percent < 0) AS falling,
           count(*) FILTER ("last" = up_level) AS buy_queues,
           count(*) FILTER ("last" = down_level) AS sell_queues,
           count(*) FILTER (i_buy_pow >= 1.5) AS strong_buying,
           sum(i_entered_money)::BIGINT AS entered_money
    FROM daily_history
    WHERE ticker NOT IN (SELECT ticker FROM list_members WHERE list_name = 'excluded')
    GROUP BY date
)
