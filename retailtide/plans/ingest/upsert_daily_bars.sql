-- uses: keyed_exports, stored_bars
WITH newest AS (
    SELECT * EXCLUDE (exported_at) FROM keyed_exports
    QUALIFY exported_at = max(exported_at) OVER (PARTITION BY ticker, date)
), changed AS (
    SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY ticker, date) = 1
    EXCEPT
    SELECT * FROM stored_bars
)
SELECT *, 'inserted' AS action FROM changed ANTI JOIN stored_bars USING (ticker, date)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN stored_bars USING (ticker, date)
UNION ALL
SELECT *, 'unchanged' FROM stored_bars ANTI JOIN changed USING (ticker, date)
