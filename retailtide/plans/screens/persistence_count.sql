-- uses: bar_hits
SELECT ticker, max(date) AS last_date, count(*)::INT AS bars,
       (count(*) FILTER (hit))::INT AS hits, count(*) FILTER (hit) >= 4 AS confirmed
FROM bar_hits
WHERE recency <= 5
GROUP BY ticker
