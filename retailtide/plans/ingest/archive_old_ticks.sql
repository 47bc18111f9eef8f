SELECT ticker, date,
       CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 60
            THEN 'live' ELSE 'archive' END AS store,
       count(*) AS ticks, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(i_entered_money)::BIGINT AS entered_money
FROM (SELECT *, ts::DATE AS date FROM tick_history)
GROUP BY ticker, date
