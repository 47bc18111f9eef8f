SELECT *, total_volume - coalesce(lag(total_volume IGNORE NULLS) OVER same_day, 0) AS traded
FROM (
    SELECT ticker, time_bucket(INTERVAL 30 MINUTE, ts) AS bar_start, count(*) AS ticks,
           first(last_price ORDER BY ts) FILTER (last_price IS NOT NULL) AS open,
           max(last_price) AS high,
           min(last_price) AS low,
           first(last_price ORDER BY ts DESC) FILTER (last_price IS NOT NULL) AS close,
           first(i_buy_pow ORDER BY ts DESC) FILTER (i_buy_pow IS NOT NULL) AS power,
           first(volume ORDER BY ts DESC) FILTER (volume IS NOT NULL) AS total_volume
    FROM tick_history
    GROUP BY ALL
)
WINDOW same_day AS (PARTITION BY ticker, bar_start::DATE ORDER BY bar_start)
