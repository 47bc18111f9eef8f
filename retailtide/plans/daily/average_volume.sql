SELECT ticker, date, volume, round(avg(volume) OVER earlier)::BIGINT AS average_volume
FROM daily_history
WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 42 PRECEDING AND 1 PRECEDING)
