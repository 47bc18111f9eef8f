-- uses: list_members
-- For the list 'selected', in the two months around the Jalali new year of 1403.
SELECT * FROM tick_history
WHERE ticker IN (SELECT ticker FROM list_members WHERE list_name = 'selected')
  AND ts::DATE BETWEEN DATE '2024-02-20' AND DATE '2024-04-19'
