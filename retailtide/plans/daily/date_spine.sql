-- uses: ticker_days
SELECT t.ticker, t.date, jalali_year, jalali_month, jalali_day,
       EXISTS (SELECT 1 FROM daily_history d WHERE d.ticker = t.ticker AND d.date = t.date) AS has_bar,
       closed.close, closed.date AS close_date
FROM ticker_days t
ASOF LEFT JOIN (SELECT * FROM daily_history WHERE close IS NOT NULL) closed
    ON t.ticker = closed.ticker AND t.date >= closed.date
