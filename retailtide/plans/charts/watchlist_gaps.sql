-- uses: watchlist_report
SELECT ticker, series, date, jalali_date
FROM (SELECT ticker, series, min(date) AS oldest, max(date) AS newest FROM watchlist_report GROUP BY ALL)
JOIN jalali_calendar ON date BETWEEN oldest AND newest
EXCEPT
SELECT ticker, series, date, jalali_date FROM watchlist_report
