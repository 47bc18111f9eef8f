-- uses: price_power_panel, strong_non_queue_screen
SELECT * FROM price_power_panel SEMI JOIN strong_non_queue_screen USING (ticker)
