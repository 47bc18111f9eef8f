SELECT ticker, date AS last_date, lead(date) OVER w AS resume_date,
       (lead(place) OVER w - place - 1)::INT AS missed_sessions, lead(price) OVER w / price AS price_ratio
FROM (
    SELECT *, dense_rank() OVER (ORDER BY date) AS place, CASE WHEN close > 0 THEN close END AS price
    FROM daily_history
)
WINDOW w AS (PARTITION BY ticker ORDER BY date)
QUALIFY missed_sessions > 0
