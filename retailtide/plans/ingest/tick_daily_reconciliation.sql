WITH ticks AS (
    SELECT *, ts::DATE AS date FROM tick_history
)
SELECT ticker, date,
       CASE WHEN count(d.ticker) = 0 THEN 'no_bar'
            WHEN count(ts) = 0 THEN 'no_ticks'
            WHEN bool_or(t.volume > d.volume) THEN 'bar_behind'
            WHEN bool_or(last_price > high OR last_price < low) THEN 'price_outside' END AS problem,
       count(ts) AS ticks, max(t.volume) AS tick_volume, max(d.volume) AS bar_volume
FROM ticks t FULL JOIN daily_history d USING (ticker, date)
WHERE date BETWEEN (SELECT min(date) FROM ticks) AND (SELECT max(date) FROM ticks)
GROUP BY ticker, date
HAVING problem IS NOT NULL
