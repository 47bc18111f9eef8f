SELECT ticker, ts::DATE AS date, metric,
       first(reading ORDER BY ts) FILTER (reading IS NOT NULL) AS open,
       max(reading) AS high,
       min(reading) AS low,
       first(reading ORDER BY ts DESC) FILTER (reading IS NOT NULL) AS close,
       count(reading) AS observations
FROM (SELECT ticker, ts, COLUMNS(* EXCLUDE (ticker, ts))::DOUBLE FROM tick_history)
UNPIVOT INCLUDE NULLS (
    reading FOR metric IN (last_price, i_buy_pow, i_buy_per_capita, i_sell_per_capita, i_entered_money)
)
GROUP BY ALL
