-- uses: jalali_calendar
WITH bars AS (
    SELECT d.*, unnest(['week', 'month']) AS period,
           unnest([date_trunc('week', date + 2)::DATE - 2, date - (jalali_day - 1)]) AS start_date
    FROM daily_history d JOIN jalali_calendar USING (date)
)
SELECT ticker, period, start_date, jalali_date AS jalali_start, count(*)::INT AS bars,
       first(open ORDER BY b.date) FILTER (open IS NOT NULL) AS open,
       max(high) AS high,
       min(low) AS low,
       first("last" ORDER BY b.date DESC) FILTER ("last" IS NOT NULL) AS close,
       sum(volume)::BIGINT AS volume,
       sum(i_entered_money)::BIGINT AS entered_money,
       avg(i_buy_pow) AS mean_power
FROM bars b JOIN jalali_calendar c ON c.date = start_date
GROUP BY ALL
