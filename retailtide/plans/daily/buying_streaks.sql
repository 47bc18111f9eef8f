-- uses: bar_hits
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS bars,
       sum(i_entered_money)::BIGINT AS entered_money,
       first(price ORDER BY date DESC) / first(price ORDER BY date) AS price_ratio,
       min(recency) = 1 AS ongoing
FROM (
    SELECT *, CASE WHEN close > 0 THEN close END AS price,
           recency + row_number() OVER (PARTITION BY ticker ORDER BY date) AS streak
    FROM bar_hits
    WHERE hit
)
GROUP BY ticker, streak
HAVING bars >= 4
