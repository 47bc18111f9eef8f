-- uses: keyed_exports, stored_bars
WITH earliest AS (
    SELECT * EXCLUDE (exported_at) FROM keyed_exports
    QUALIFY exported_at = min(exported_at) OVER (PARTITION BY ticker, date)
), added AS (
    SELECT * FROM earliest ANTI JOIN stored_bars USING (ticker, date)
    QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1
), averaged AS (
    SELECT *, round(avg(volume) OVER earlier)::BIGINT AS average_volume
    FROM (SELECT * FROM added UNION ALL SELECT * FROM stored_bars)
    WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 42 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM averaged SEMI JOIN added USING (ticker, date)
