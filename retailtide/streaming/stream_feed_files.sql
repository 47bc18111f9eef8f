-- uses: read_feed_files, jalali_calendar
WITH judged AS (
    SELECT file_id, malformed AS broken,
           CASE WHEN NOT regexp_full_match(ticker, '[\t-\r\x{85}\pZ]*')
                THEN date + TRY_CAST(download[12:] AS TIME) END AS loaded_ts
    FROM read_feed_files
    LEFT JOIN jalali_calendar
        ON jalali_date = regexp_extract(download, '^(.{10}) ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$', 1)
)
SELECT file_id, count(broken) AS lines, count(*) FILTER (broken) AS malformed,
       count(*) FILTER (NOT broken AND loaded_ts IS NULL) AS bad_keys,
       count(loaded_ts) AS loaded, max(loaded_ts) AS newest_ts
FROM feed_files LEFT JOIN judged USING (file_id)
GROUP BY file_id
