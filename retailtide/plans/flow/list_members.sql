SELECT * FROM (
    SELECT DISTINCT list_name,
           regexp_replace(ticker, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS ticker
    FROM ticker_lists
)
WHERE ticker <> ''
