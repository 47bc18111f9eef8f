-- uses: jalali_calendar
SELECT ticker, date, jalali_date, open, high, low, "last" AS close, volume,
       CASE WHEN "last" >= open THEN 'up' WHEN "last" < open THEN 'down' END AS direction
FROM daily_history LEFT JOIN jalali_calendar USING (date)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 59
