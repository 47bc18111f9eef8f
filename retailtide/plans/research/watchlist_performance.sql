-- uses: list_members
WITH counting AS (
    SELECT ticker, date, close_percent::DOUBLE AS change FROM daily_history
    WHERE close_percent > -100
      AND ticker NOT IN (SELECT ticker FROM list_members WHERE list_name = 'excluded')
), market AS (
    SELECT date, 1 + avg(change) / 100 AS market_growth FROM counting GROUP BY date
), held AS (
    SELECT list_name, date, count(*) AS tickers, 1 + avg(change) / 100 AS growth
    FROM counting JOIN list_members USING (ticker)
    GROUP BY ALL
), levels AS (
    SELECT list_name, date, tickers, 100 * product(growth) OVER so_far AS level,
           100 * product(market_growth) OVER so_far AS market_level
    FROM held JOIN market USING (date)
    WINDOW so_far AS (PARTITION BY list_name ORDER BY date)
)
SELECT list_name, date, tickers, level,
       greatest(100, max(level) OVER (PARTITION BY list_name ORDER BY date)) AS peak, market_level
FROM levels
