SELECT * FROM tick_history ANTI JOIN legacy_ticks USING (ticker, ts)
UNION ALL BY NAME
SELECT * FROM legacy_ticks
