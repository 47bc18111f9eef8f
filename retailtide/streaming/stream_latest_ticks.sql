SELECT *, count(*) OVER (PARTITION BY ticker) AS ticks_seen
FROM tick_history
QUALIFY ts = max(ts) OVER (PARTITION BY ticker)
