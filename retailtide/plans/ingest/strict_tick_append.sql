-- uses: tick_rows
SELECT ts, incoming, clashes, if(clashes > 0, 'refused', 'appended') AS status,
       (SELECT count(*) FROM tick_history h WHERE h.ts = offers.ts) + if(clashes > 0, 0, incoming) AS stored
FROM (
    SELECT ts, count(*) AS incoming, count(h.ticker) AS clashes
    FROM tick_rows LEFT JOIN tick_history h USING (ticker, ts)
    GROUP BY ts
) offers
