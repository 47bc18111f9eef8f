-- uses: jalali_calendar
SELECT ticker, date, jalali_date, count(*) AS ticks, min(ts) AS first_ts, max(ts) AS last_ts,
       (row_number() OVER (PARTITION BY ticker ORDER BY date DESC))::INT AS recency
FROM tick_history JOIN jalali_calendar ON date = ts::DATE
GROUP BY ticker, date, jalali_date
