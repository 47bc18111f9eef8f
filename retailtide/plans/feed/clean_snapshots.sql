-- uses: quote_versions
SELECT * EXCLUDE (versions), coalesce(time_sec BETWEEN 9 * 3600 AND 14 * 3600, true) AS in_session
FROM quote_versions
WHERE versions = 1
