-- uses: clean_snapshots
SELECT ts, ticker,
       lag(place) OVER (PARTITION BY ticker ORDER BY ts) IS DISTINCT FROM place - 1 AS entered,
       min(ts) OVER (PARTITION BY ticker) AS first_seen
FROM (SELECT ts, ticker, dense_rank() OVER (ORDER BY ts) AS place FROM clean_snapshots WHERE in_session)
