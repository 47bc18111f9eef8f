-- uses: intraday_series, list_members
SELECT * FROM intraday_series
WHERE ticker IN (SELECT ticker FROM list_members WHERE list_name = 'selected')
