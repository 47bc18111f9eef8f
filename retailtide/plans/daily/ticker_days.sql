-- uses: jalali_calendar
-- Every calendar day from each ticker's first bar to its last.
SELECT ticker, c.*
FROM (SELECT ticker, min(date) AS oldest, max(date) AS newest FROM daily_history GROUP BY ticker)
JOIN jalali_calendar c ON date BETWEEN oldest AND newest
