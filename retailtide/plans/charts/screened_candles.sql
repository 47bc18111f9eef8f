-- uses: screened_power_panel, candle_geometry
SELECT panel.*, direction, body, upper_wick, lower_wick
FROM screened_power_panel panel JOIN candle_geometry USING (ticker, date)
