-- uses: clean_snapshots
-- Clean quotes with their unrounded indicators.
SELECT *,
       (vol_buy_r / nullif(no_buy_r, 0)) / nullif(vol_sell_r / nullif(no_sell_r, 0), 0) AS i_buy_pow,
       vol_buy_r * final / nullif(no_buy_r, 0) / 1e7 AS i_buy_per_capita,
       vol_sell_r * final / nullif(no_sell_r, 0) / 1e7 AS i_sell_per_capita,
       (vol_sell_i - vol_buy_i) * final / 1e7 AS i_entered_money,
       vol_buy_r / nullif(volume, 0) AS i_buy_ratio,
       vol_sell_r / nullif(volume, 0) AS i_sell_ratio
FROM clean_snapshots
