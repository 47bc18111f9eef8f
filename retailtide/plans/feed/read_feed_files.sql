WITH bodies AS (
    SELECT file_id, format, string_split(body, chr(10)) AS parts
    FROM feed_files
    WHERE format IN ('csv', 'json')
), lines AS (
    SELECT file_id, format, generate_subscripts(parts, 1)::INT AS line_no,
           regexp_replace(unnest(parts), '\r$', '') AS line
    FROM bodies
), csv AS (
    SELECT file_id, line_no,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN regexp_extract_all(
               CASE WHEN line_no = 1 THEN ltrim(line, chr(65279)) ELSE line END || ',',
               '((?:"[^"]*"|[^,"])*),', 1
           )] AS fields
    FROM lines
    WHERE format = 'csv' AND len(string_split(line, '"')) % 2 = 1
), objects AS (
    SELECT file_id, line_no, TRY_CAST(line AS JSON) AS object FROM lines WHERE format = 'json'
), parsed AS (
    SELECT file_id, data.line_no, header.fields AS names, data.fields AS texts
    FROM csv data JOIN csv header USING (file_id)
    WHERE header.line_no = 1 AND len(header.fields) = len(data.fields)
    UNION ALL
    SELECT file_id, line_no, json_keys(object), json_extract_string(object, '$.*')
    FROM objects
    WHERE json_type(object) = 'OBJECT'
), cells AS (
    SELECT file_id, line_no, replace(replace(lower(field), '(%)', '_percent'), ' ', '_') AS name,
           nullif(text, '') AS word,
           CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                 AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM (SELECT file_id, line_no, unnest(names) AS field, unnest(texts) AS text FROM parsed)
)
SELECT file_id, line_no, bool_and(names IS NULL) AS malformed,
       max(word) FILTER (name = 'ticker') AS ticker,
       max(word) FILTER (name = 'download') AS download,
       max(word) FILTER (name = 'time') AS "time",
       max(word) FILTER (name = 'trade_type') AS trade_type,
       max(word) FILTER (name = 'market') AS market,
       max(number) FILTER (name = 'open') AS open,
       max(number) FILTER (name = 'high') AS high,
       max(number) FILTER (name = 'low') AS low,
       max(number) FILTER (name = 'close') AS close,
       max(number) FILTER (name = 'close_percent') AS close_percent,
       max(number) FILTER (name = 'final') AS final,
       max(number) FILTER (name = 'final_percent') AS final_percent,
       max(number) FILTER (name = 'day_ul') AS day_ul,
       max(number) FILTER (name = 'day_ll') AS day_ll,
       max(number) FILTER (name = 'volume') AS volume,
       max(number) FILTER (name = 'vol_buy_r') AS vol_buy_r,
       max(number) FILTER (name = 'vol_sell_r') AS vol_sell_r,
       max(number) FILTER (name = 'no_buy_r') AS no_buy_r,
       max(number) FILTER (name = 'no_sell_r') AS no_sell_r,
       max(number) FILTER (name = 'vol_buy_i') AS vol_buy_i,
       max(number) FILTER (name = 'vol_sell_i') AS vol_sell_i,
       max(number) FILTER (name = 'eps') AS eps
FROM lines LEFT JOIN parsed USING (file_id, line_no) LEFT JOIN cells USING (file_id, line_no)
WHERE NOT regexp_full_match(line, '[\t-\r\x{85}\pZ]*') AND (format = 'json' OR line_no > 1)
GROUP BY file_id, line_no
