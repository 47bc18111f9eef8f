-- uses: price_candles, charted_candles, list_members
SELECT ticker, series, date, jalali_date, COLUMNS('open|high|low|close')::DOUBLE, volume
FROM (
    SELECT 'price' AS series, ticker, date, open, high, low, close, volume FROM price_candles
    UNION ALL
    SELECT series, ticker, date, open, high, low, close, volume
    FROM charted_candles JOIN (
        VALUES ('power', 'i_buy_pow'), ('buy', 'i_buy_per_capita'), ('sell', 'i_sell_per_capita')
    ) charted(series, metric) USING (metric)
)
LEFT JOIN jalali_calendar USING (date)
WHERE ticker IN (SELECT ticker FROM list_members WHERE list_name = 'selected')
