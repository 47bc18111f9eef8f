-- uses: list_members, stored_bars
-- For two named tickers and the list 'selected', from 2024-02-20 on.
SELECT * FROM stored_bars
WHERE date >= DATE '2024-02-20'
  AND (ticker IN ('QXHYNTV', 'NOSUCH')
       OR ticker IN (SELECT ticker FROM list_members WHERE list_name = 'selected'))
