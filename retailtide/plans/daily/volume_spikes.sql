-- uses: average_volume
SELECT ticker, date, a.volume, a.average_volume, a.volume / nullif(a.average_volume, 0) AS volume_ratio,
       CASE WHEN i_buy_pow >= 1 THEN 'buyers' WHEN i_buy_pow < 1 THEN 'sellers' END AS led_by
FROM average_volume a JOIN daily_history USING (ticker, date)
WHERE a.average_volume > 0 AND a.volume >= 3 * a.average_volume::HUGEINT
