-- uses: feed_group_rows
SELECT * FROM basket_history
UNION ALL
SELECT * FROM feed_group_rows ANTI JOIN basket_history USING (basket, ts)
