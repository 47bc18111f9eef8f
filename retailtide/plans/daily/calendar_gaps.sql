-- uses: ticker_days
SELECT ticker, date, jalali_date FROM ticker_days ANTI JOIN daily_history USING (ticker, date)
