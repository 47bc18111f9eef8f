-- uses: daily_rows, stored_bars
WITH added AS (
    SELECT * FROM daily_rows ANTI JOIN stored_bars USING (ticker, date)
), averaged AS (
    SELECT *, round(avg(volume) OVER earlier)::BIGINT AS average_volume
    FROM (SELECT * FROM added UNION ALL SELECT * FROM stored_bars)
    WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 42 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM averaged SEMI JOIN added USING (ticker, date)
