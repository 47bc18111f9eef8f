-- uses: tick_rows, type_snapshots
WITH newest AS (
    SELECT ticker, ts, volume FROM tick_rows WHERE ts = (SELECT max(ts) FROM type_snapshots)
), earlier AS (
    SELECT ticker, date, volume, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS age
    FROM daily_history
    WHERE date < (SELECT max(ts)::DATE FROM newest)
), readings AS (
    SELECT ticker, ts::DATE AS date, first(volume ORDER BY ts DESC) AS so_far
    FROM tick_history
    WHERE ts::TIME <= (SELECT max(ts)::TIME FROM newest) AND volume IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT ticker, round(avg(volume))::BIGINT AS average_volume,
           avg(so_far / nullif(volume, 0)) FILTER (volume > 0) AS volume_share
    FROM earlier LEFT JOIN readings USING (ticker, date)
    WHERE age <= 42
    GROUP BY ticker
)
SELECT *, volume / nullif(average_volume * volume_share, 0) AS pace
FROM newest LEFT JOIN usual USING (ticker)
