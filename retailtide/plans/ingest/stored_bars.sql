-- The daily history without the average volume that a store may keep beside it.
SELECT COLUMNS(lambda name: name <> 'average_volume') FROM daily_history
