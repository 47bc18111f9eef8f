-- uses: candle_geometry, strong_non_queue_screen
SELECT * FROM candle_geometry SEMI JOIN strong_non_queue_screen USING (ticker)
