-- uses: tick_rows
SELECT * FROM tick_rows ANTI JOIN tick_history USING (ticker, ts)
