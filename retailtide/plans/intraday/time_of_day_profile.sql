WITH readings AS (
    SELECT *, ts::DATE AS date, strftime(time_bucket(INTERVAL 30 MINUTE, ts), '%H:%M') AS slot
    FROM tick_history
    QUALIFY row_number() OVER (PARTITION BY ticker, date, slot ORDER BY ts DESC) = 1
)
SELECT ticker, slot, count(*) AS sessions, median(r.i_buy_pow::DOUBLE) AS median_power,
       avg(CASE WHEN d.volume > 0 THEN r.volume / d.volume END) AS volume_share
FROM readings r LEFT JOIN daily_history d USING (ticker, date)
GROUP BY ticker, slot
